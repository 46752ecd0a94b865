"""Exact similarity self-join that links all lines meeting an edit similarity threshold, wherever the edits occur.

Lines are packed into blocks by length, and each pair of blocks with compatible lengths forms one tile
of bounded size. A pair in a tile is skipped only if its lines are already linked, or if it is pruned
by a lower bound on the edit distance: the length difference, the number of unshared trigrams, or the
distance between the prefixes. The cost is quadratic in the number of lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.batches import Columns, expand_ranges, map_batches, sizes_to_offsets
from erario.llm.edit_similarity import max_allowed_edits, are_within
from erario.llm.staging import Stage

BLOCK_CHARACTERS = 1 << 19

# Fixed overhead added to each line's length, which bounds the number of short lines in a block.
_LINE_WEIGHT = 128
_BLOCKS_PER_TASK = 16
_STRIP_LINES = 1024
_WORDS_PER_BATCH = 1 << 14

# The lower bounds compare code points modulo this number. A collision can only lower a distance.
_NUM_SYMBOLS = 127
_NGRAM_SIZE = 3
_NGRAM_BITS = 21
_COLUMNS_PER_CHARACTER = 8


class _LineBlock:
    """Lines sorted by length, with their symbols in one flat array. Each line is zero-padded at the end."""

    def __init__(self, members: pa.StructArray):
        self.lines = members.field("line").to_pylist()
        self.groups = members.field("group").to_numpy()
        self.lengths = np.fromiter(map(len, self.lines), np.int64)
        self.starts = sizes_to_offsets(self.lengths + _NGRAM_SIZE - 1)[:-1]
        padded = ("\0" * (_NGRAM_SIZE - 1)).join([*self.lines, ""])
        self.symbols = (
            np.frombuffer(padded.encode("utf-32-le"), "<u4") % _NUM_SYMBOLS
        ).astype(np.uint8)

    def openings(self, line_indices: np.ndarray, size: int) -> np.ndarray:
        """Return the first ``size`` symbols of each given line, as a matrix with one column per line."""
        return self.symbols[
            self.starts[line_indices]
            + np.minimum(np.arange(size)[:, None], self.lengths[line_indices])
        ]

    def grams(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each trigram's line index, and a hash of the trigram and its occurrence number in that line."""
        positions = expand_ranges(self.starts, self.lengths)
        keys = line_indices = np.repeat(np.arange(len(self.lines)), self.lengths)
        for offset in range(_NGRAM_SIZE):
            keys = keys << _NGRAM_BITS // _NGRAM_SIZE | self.symbols[positions + offset]
        keys.sort()
        occurrences = expand_ranges(
            0, np.diff(np.flatnonzero(np.diff(keys, prepend=-1)), append=len(keys))
        )
        return line_indices, (keys + occurrences * 0x9E3779B1) & (1 << _NGRAM_BITS) - 1


def _build_trigram_profiles(
    left: _LineBlock, right: _LineBlock
) -> Iterator[np.ndarray]:
    """Yield a count matrix per block, one row per line, whose dot products are upper bounds on shared trigrams.

    Frequent trigrams get a dedicated column. The others share columns, which can only increase a dot product.
    """
    trigrams = left.grams(), right.grams()
    pair_counts = np.multiply(
        *(np.bincount(hashes, minlength=1 << _NGRAM_BITS) for _, hashes in trigrams)
    )
    shared_hashes = np.flatnonzero(pair_counts)
    half_width = (
        min(
            len(shared_hashes),
            _COLUMNS_PER_CHARACTER
            * int(min(left.lengths.mean(), right.lengths.mean())),
        )
        // 2
        + 1
    )
    ranks = np.arange(len(shared_hashes))
    hash_to_column = np.full(len(pair_counts), -1, np.int32)
    hash_to_column[shared_hashes[np.argsort(-pair_counts[shared_hashes])]] = np.where(
        ranks < half_width, ranks, half_width + ranks % half_width
    )
    for block, (line_indices, hashes) in zip((left, right), trigrams):
        columns = hash_to_column[hashes]
        counts = np.bincount(
            (line_indices * 2 * half_width + columns)[columns >= 0],
            minlength=len(block.lines) * 2 * half_width,
        )
        # float32 represents integers exactly only up to 2**24.
        yield counts.reshape(-1, 2 * half_width).astype(
            np.float32 if block.lengths[-1] < 1 << 24 else np.float64
        )


def _edit_distance_lower_bounds(
    longer: _LineBlock,
    longer_indices: np.ndarray,
    shorter: _LineBlock,
    shorter_indices: np.ndarray,
    prefix_length: int,
) -> np.ndarray:
    """Return each pair's edit distance after trimming equal-length suffixes to leave about ``prefix_length`` symbols.

    This never exceeds the distance between the full lines. It vectorizes the bit-parallel algorithm of
    ``is_within_edit_distance`` over many pairs, using the same notation. Each 64-bit word lags one column
    behind the previous word, because it depends on that word's carries.
    """
    length_diffs = longer.lengths[longer_indices] - shorter.lengths[shorter_indices]
    n_columns = prefix_length - length_diffs.min()
    n_words = (n_columns + length_diffs.max() + 63) // 64
    word_indices = np.arange(n_words)[:, None]

    unique_lines, inverse = np.unique(longer_indices, return_inverse=True)
    mask_offsets = (
        word_indices * len(unique_lines) + np.arange(len(unique_lines))
    ) * _NUM_SYMBOLS
    match_masks = np.zeros(mask_offsets.size * _NUM_SYMBOLS, np.uint64)
    prefixes = longer.openings(unique_lines, 64 * n_words)
    for bit in range(64):
        match_masks[mask_offsets + prefixes[bit::64]] |= np.uint64(1 << bit)
    mask_offsets = mask_offsets.take(inverse, axis=1)
    unique_lines, inverse = np.unique(shorter_indices, return_inverse=True)
    symbols = shorter.openings(unique_lines, n_columns).take(inverse, axis=1)

    all_vp = ~np.zeros(mask_offsets.shape, np.uint64)
    all_vn = np.zeros(mask_offsets.shape, np.uint64)
    hp_carry, hn_carry = np.zeros((2, n_words + 1, len(longer_indices)), np.uint64)
    hp_carry[0] = 1
    for step in range(n_columns + n_words - 1):
        start = max(0, step - n_columns + 1)
        stop = min(n_words, step + 1)
        vp, vn = all_vp[start:stop], all_vn[start:stop]
        matches = match_masks.take(
            mask_offsets[start:stop] + symbols[step - stop + 1 : step - start + 1][::-1]
        )
        matches |= hn_carry[start:stop]
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        hp, hn = vn | ~(d0 | vp), vp & d0
        carries = hp >> 63, hn >> 63
        hp = hp << 1 | hp_carry[start:stop]
        hn = hn << 1 | hn_carry[start:stop]
        hp_carry[start + 1 : stop + 1], hn_carry[start + 1 : stop + 1] = carries
        vp[:], vn[:] = hn | ~(d0 | hp), d0 & hp

    row_mask = ~(
        ~np.uint64(0)
        << np.clip(n_columns + length_diffs - 64 * word_indices, 0, 64).astype(
            np.uint64
        )
    )
    n_positive, n_negative = (
        np.bitwise_count(deltas & row_mask).sum(axis=0, dtype=np.int64)
        for deltas in (all_vp, all_vn)
    )
    return n_columns + n_positive - n_negative


def _batch_pairs_by_size(
    prefix_lengths: np.ndarray, length_diffs: np.ndarray
) -> Iterator[np.ndarray]:
    n_words = (prefix_lengths + 63) // 64
    for size in np.unique(n_words):
        pairs = np.flatnonzero(n_words == size)
        n_batches = min(len(pairs), len(pairs) * size // _WORDS_PER_BATCH + 1)
        yield from np.array_split(
            pairs[np.argsort(length_diffs[pairs], kind="stable")], n_batches
        )


def _find_tile_links(
    longer: _LineBlock, shorter: _LineBlock, min_similarity: float
) -> Iterator[tuple[int, int]]:
    max_edits = max_allowed_edits(longer.lengths, min_similarity)
    # Unrelated texts differ in over two thirds of their characters, so they exceed the edit budget within this prefix.
    prefix_lengths = max_edits * 3 // 2 + 12
    profiles, other_profiles = _build_trigram_profiles(longer, shorter)
    all_groups = np.concatenate([longer.groups, shorter.groups])
    groups, other_groups = np.split(all_groups, [len(longer.lines)])
    for start in range(0, len(longer.lines), _STRIP_LINES):
        strip = slice(start, start + _STRIP_LINES)
        is_candidate = (
            profiles[strip] @ other_profiles.T
            >= (longer.lengths - _NGRAM_SIZE * max_edits)[strip, None]
        )
        is_candidate &= shorter.lengths >= (longer.lengths - max_edits)[strip, None]
        is_candidate &= other_groups != groups[strip, None]
        rows, columns = np.nonzero(
            np.tril(is_candidate, start - 1) if longer is shorter else is_candidate
        )
        rows = rows + start
        for pairs in _batch_pairs_by_size(
            prefix_lengths[rows], longer.lengths[rows] - shorter.lengths[columns]
        ):
            pairs = pairs[groups[rows[pairs]] != other_groups[columns[pairs]]]
            if not len(pairs):
                continue
            longer_indices = rows[pairs]
            shorter_indices = columns[pairs]
            within_bound = (
                _edit_distance_lower_bounds(
                    longer,
                    longer_indices,
                    shorter,
                    shorter_indices,
                    prefix_lengths[longer_indices].max(),
                )
                <= max_edits[longer_indices]
            )
            for i, j in zip(
                longer_indices[within_bound], shorter_indices[within_bound]
            ):
                group = int(groups[i])
                other_group = int(other_groups[j])
                texts = (longer.lines[i], shorter.lines[j])
                edit_budget = int(max_edits[i])
                if group != other_group and are_within(*texts, edit_budget):
                    all_groups[all_groups == other_group] = group
                    yield group, other_group


def _search_block_pairs(
    batches: Iterator[pa.RecordBatch], min_similarity: float
) -> Iterator[Columns]:
    for batch in batches:
        for is_same_block, members, other_members in zip(*batch.columns):
            longer = _LineBlock(members.values)
            shorter = (
                longer if is_same_block.as_py() else _LineBlock(other_members.values)
            )
            if links := list(_find_tile_links(longer, shorter, min_similarity)):
                yield dict(zip(("group", "other_group"), zip(*links)))


def _build_line_blocks(lines: DataFrame, block_size: int, stage: Stage) -> DataFrame:
    """Pack lines into blocks of about ``block_size`` characters, distributing lines of equal length by hash."""
    lines = lines.select(F.length("line").alias("length"), "group", "line")
    length_weights = stage(
        lines.groupBy("length").agg(
            F.sum(F.col("length") + _LINE_WEIGHT).alias("weight")
        )
    )
    n_blocks = (length_weights.agg(F.sum("weight")).first()[0] or 0) // block_size
    length_weights = length_weights.withColumn(
        "start", F.sum("weight").over(Window.orderBy("length")) - F.col("weight")
    )
    block_id = F.floor(
        (F.col("start") + F.pmod(F.xxhash64("line"), F.col("weight"))) / block_size
    )
    assigned_lines = lines.join(F.broadcast(length_weights), "length").withColumn(
        "block", block_id
    )
    n_partitions = max(
        lines.sparkSession.sparkContext.defaultParallelism, n_blocks // _BLOCKS_PER_TASK
    )
    return (
        assigned_lines.repartition(n_partitions, "block")
        .groupBy("block")
        .agg(
            F.min("length").alias("shortest"),
            F.max("length").alias("longest"),
            F.sort_array(F.collect_list(F.struct(*lines.columns))).alias("members"),
        )
    )


def find_cross_group_links(
    lines: DataFrame,
    min_similarity: float,
    stage: Stage,
    block_size: int = BLOCK_CHARACTERS,
) -> DataFrame:
    """Return enough ``(group, other_group)`` edges to connect the groups of every pair of similar lines.

    Each input row has a ``line`` and its known ``group``, both non-null. Similarity is defined as in
    ``is_similar``. Tiles are read from the staged blocks, so no text is shuffled per tile.
    """
    blocks = stage(_build_line_blocks(lines, block_size, stage))
    other_blocks = blocks.toDF(*(f"other_{name}" for name in blocks.columns)).hint(
        "shuffle_replicate_nl"
    )
    lengths_compatible = F.col("other_longest") >= F.floor(
        F.col("shortest") * min_similarity
    )
    tiles = blocks.join(
        other_blocks, (F.col("other_block") <= F.col("block")) & lengths_compatible
    )
    tiles = tiles.select(
        (F.col("block") == F.col("other_block")).alias("same"),
        "members",
        "other_members",
    )
    return map_batches(
        tiles,
        partial(_search_block_pairs, min_similarity=min_similarity),
        "group long, other_group long",
    )
