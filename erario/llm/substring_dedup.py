"""Substring deduplication: find passages repeated from earlier documents using relative Lempel-Ziv parsing.

The corpus is split into overlapping blocks of words. Each block is both a text to parse and a
reference for later documents. A block is greedily factorised against a reference, and the long
factors, extended at their boundaries, are its duplicate spans. Matches are verified on the words
themselves, never on hashes alone.

Every block is indexed, but comparing all pairs would be quadratic and most pairs would not match.
For each window of a block, the index therefore selects one earlier block that contains it:

1. A window's anchor is the minimum hash of its short word n-grams (its minimizer), so identical windows
   have the same anchor. Consecutive windows with the same anchor form a run, and only anchors that
   occur in at least two documents are kept.
2. A run that also occurs in an earlier document is paired with the block of its first occurrence. A
   passage shared by millions of documents therefore costs one candidate pair per document.
3. When different runs share an anchor, as at the ends of a copied passage, their first occurrences
   are compared window by window.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, expand_ranges, map_chunks, sizes_to_offsets
from erario.llm.documents import KEY, select_keyed_texts, attach_results, replace_text
from erario.llm.relative_lz import ReferenceBlock
from erario.llm.simhash import hash_features
from erario.llm.spans import merge_spans
from erario.llm.staging import Stage, keep, workspace
from erario.operators.groups import with_group_aggregates

BLOCK_WINDOWS = 1024

# An odd multiplier and its inverse modulo 2**64, for polynomial rolling hashes of word ranges.
_ROLLING_HASH_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_ROLLING_HASH_BASE, -1, 1 << 64)

# A run covers the word range [``start``, ``stop``) of a block; ``digest`` is the hash of those words.
_RUN_SCHEMA = "doc_id long, block long, start int, stop int, anchor long, digest long"

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)


def _split_into_blocks(
    piece: pa.RecordBatch, window: int, block_windows: int
) -> Columns:
    """Split texts into blocks that overlap by ``window - 1`` words, so exactly one block contains each window."""
    row_indices, word_offsets, blocks = [], [], []
    for row_index, text in enumerate(piece["text"].cast(pa.large_binary()).to_pylist()):
        words = text.split()
        for offset in range(0, len(words) - window + 1, block_windows):
            row_indices.append(row_index)
            word_offsets.append(offset)
            blocks.append(
                b" ".join(words[offset : offset + block_windows + window - 1])
            )
    return {
        **{name: piece[name].take(np.array(row_indices, int)) for name in KEY},
        "first_word": word_offsets,
        "words": blocks,
    }


def _build_rolling_hasher(
    blocks: pa.Array,
) -> tuple[Callable[[np.ndarray | slice, np.ndarray | slice], np.ndarray], np.ndarray]:
    """Return a function that hashes word ranges of the concatenated blocks, and each block's word offset."""
    hashes_by_block = [hash_features(words.split()) for words in blocks.to_pylist()]
    hashes = np.concatenate(hashes_by_block)
    powers, inverse_powers = (
        np.cumprod(np.full(len(hashes), factor, np.uint64))
        for factor in (_ROLLING_HASH_BASE, _BASE_INVERSE)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * powers)])
    offsets = sizes_to_offsets([len(block_hashes) for block_hashes in hashes_by_block])
    return (
        lambda starts, stops: (
            (prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]
        ).view(np.int64),
        offsets,
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while step := min(current_width, width - current_width):
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_anchor_runs(piece: pa.RecordBatch, window: int) -> Columns:
    hash_ranges, offsets = _build_rolling_hasher(piece["words"])
    ngram_size = max(window // 3, 1)
    anchors = _sliding_minimum(
        hash_ranges(slice(offsets[-1] - ngram_size + 1), slice(ngram_size, None)),
        window - ngram_size + 1,
    )
    n_windows = np.diff(offsets) - window + 1
    row_indices, starts = np.repeat(np.arange(len(piece)), n_windows), expand_ranges(
        offsets[:-1], n_windows
    )
    anchors = anchors[starts]
    is_boundary = (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1])
    is_run_start = np.append(True, is_boundary)
    is_run_end = np.append(is_boundary, True)
    row_indices, starts, stops = (
        row_indices[is_run_start],
        starts[is_run_start],
        starts[is_run_end] + window,
    )
    return {
        **{name: piece[name].take(row_indices) for name in ("doc_id", "block")},
        "start": starts - offsets[row_indices],
        "stop": stops - offsets[row_indices],
        "anchor": anchors[is_run_start],
        "digest": hash_ranges(starts, stops),
    }


def _split_into_windows(piece: pa.RecordBatch, window: int) -> Columns:
    hash_ranges, offsets = _build_rolling_hasher(piece["words"])
    run_starts, run_stops, anchors = (
        field.to_numpy() for field in piece["stretches"].flatten().flatten()
    )
    n_windows = run_stops - run_starts - window + 1
    row_indices = np.repeat(
        piece["stretches"].value_parent_indices().to_numpy(), n_windows
    )
    starts = expand_ranges(run_starts, n_windows)
    return {
        **{name: piece[name].take(row_indices) for name in ("doc_id", "block")},
        "start": starts,
        "stop": starts + window,
        "anchor": np.repeat(anchors, n_windows),
        "digest": hash_ranges(
            offsets[row_indices] + starts, offsets[row_indices] + starts + window
        ),
    }


def _filter_shared_anchors(runs: DataFrame) -> DataFrame:
    """Keep runs whose anchor occurs in multiple documents. The struct join key lets Spark split skewed anchors."""
    anchors = runs.groupBy("anchor").agg(
        (F.min("doc_id") < F.max("doc_id")).alias("in_several")
    )
    shared_anchors = anchors.filter("in_several").select(
        F.struct("anchor").alias("shared")
    )
    return runs.join(shared_anchors, F.struct("anchor") == F.col("shared"), "left_semi")


def _with_first_occurrence(runs: DataFrame) -> DataFrame:
    """Add the ``reference`` block where each run first occurs, and whether it is in an ``earlier`` document."""
    runs_with_first = with_group_aggregates(
        runs, ["anchor", "digest"], F.min(F.struct("doc_id", "block")).alias("first")
    )
    is_earlier = F.col("first.doc_id") < F.col("doc_id")
    return runs_with_first.withColumns(
        {"reference": F.col("first.block"), "earlier": is_earlier}
    ).drop("first")


def _index(
    docs: DataFrame, window: int, block_windows: int, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Index all blocks. Return the runs whose anchor occurs in multiple documents, and the blocks containing them."""
    with workspace(docs.sparkSession) as stage_temp:
        split_blocks = partial(
            _split_into_blocks, window=window, block_windows=block_windows
        )
        schema = "doc_id long, text_hash long, first_word long, words binary"
        blocks = map_chunks(
            select_keyed_texts(docs).filter(F.isnotnull("doc_id")), split_blocks, schema
        )
        blocks = stage_temp(blocks.withColumn("block", F.monotonically_increasing_id()))
        runs = stage_temp(
            map_chunks(
                blocks,
                partial(_find_anchor_runs, window=window),
                _RUN_SCHEMA,
                by="words",
            )
        )
        shared_runs = stage(_filter_shared_anchors(runs))
        block_ids = shared_runs.select("block").distinct()
        return shared_runs, stage(
            blocks.join(block_ids.hint("merge"), "block", "left_semi")
        )


def _build_match_candidates(
    runs: DataFrame, blocks: DataFrame, window: int, stage: Stage
) -> DataFrame:
    """Return candidate ``block`` and ``reference`` pairs, each with the word range of the block to parse."""
    runs = stage(_with_first_occurrence(runs))
    ambiguous_runs = _filter_shared_anchors(runs.filter(~F.col("earlier"))).groupBy(
        "block"
    )
    ambiguous_runs = ambiguous_runs.agg(
        F.collect_list(F.struct("start", "stop", "anchor")).alias("stretches")
    )
    split_windows = partial(_split_into_windows, window=window)
    windows = stage(
        map_chunks(
            blocks.join(ambiguous_runs, "block"), split_windows, _RUN_SCHEMA, by="words"
        )
    )

    duplicates = (
        runs.unionByName(_with_first_occurrence(windows))
        .filter("earlier")
        .groupBy("block", "reference")
    )
    return duplicates.agg(F.min("start").alias("start"), F.max("stop").alias("stop"))


def _match_spans(piece: pa.RecordBatch, window: int) -> Columns:
    spans = []
    for reference, pairs in groupby(piece.to_pylist(), itemgetter("reference_words")):
        index = ReferenceBlock(reference.split())
        for pair in pairs:
            words = pair["words"].split()[pair["start"] : pair["stop"]]
            offset = pair["first_word"] + pair["start"]
            for start, stop in index.shared_spans(words, window):
                spans.append(
                    (pair["doc_id"], pair["text_hash"], offset + start, offset + stop)
                )
    return dict(
        zip((*KEY, "start", "stop"), np.array(spans, np.int64).reshape(-1, 4).T)
    )


def duplicate_spans(
    docs: DataFrame, window: int = 50, block_windows: int = BLOCK_WINDOWS
) -> DataFrame:
    """Return the key and duplicate word ``spans`` of each document that repeats text from an earlier one.

    A word is a duplicate if it is part of ``window`` consecutive words that also occur in a document with a
    smaller id. Words are split on ASCII whitespace, compared without normalisation and indexed from 0. Repeats
    within a document, or across rows with the same id, don't count. Rows with a null id are ignored.
    ``block_windows`` only affects performance, never the result.
    """
    if window < 1 or block_windows < 1:
        raise ValueError("windows and blocks can't be empty")
    with workspace(docs.sparkSession) as stage:
        runs, blocks = _index(docs, window, block_windows, stage)
        references = blocks.select(
            F.col("block").alias("reference"), F.col("words").alias("reference_words")
        )
        pairs = stage(
            _build_match_candidates(runs, blocks, window, stage).join(blocks, "block")
        ).join(references, "reference")
        pairs = pairs.withColumn(
            "bytes", F.length("words") + F.length("reference_words")
        )
        schema = "doc_id long, text_hash long, start long, stop long"
        spans = map_chunks(
            pairs.sortWithinPartitions("reference"),
            partial(_match_spans, window=window),
            schema,
            by="bytes",
        )
        spans_by_doc = spans.groupBy(*KEY).agg(
            F.collect_set(F.struct("start", "stop")).alias("spans")
        )
        return keep(
            spans_by_doc.withColumn("spans", merge_spans(F.col("spans"))),
            "duplicate-spans",
        )


def _remove_word_spans(text: str | None, spans: Sequence[dict] | None) -> str | None:
    if not spans:
        return text
    words = _WORD_AND_SPACE.findall(text)
    leading_whitespace = text[: len(text) - sum(map(len, words))]
    for span in reversed(spans):
        del words[span["start"] : span["stop"]]
    return leading_whitespace + "".join(words)


def remove_spans(text: Column, spans: Column) -> Column:
    """Remove the words in ``spans``, and the whitespace after each, from a text. Spans must be sorted and disjoint."""

    def remove_spans_batch(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        return pa.array(
            (
                _remove_word_spans(t.as_py(), s.as_py())
                for t, s in zip(texts, span_lists)
            ),
            texts.type,
        )

    return F.arrow_udf(remove_spans_batch, "string")(text, spans)


def drop_duplicate_spans(docs: DataFrame, window: int = 50) -> DataFrame:
    """Remove each document's ``duplicate_spans``. No rows are dropped; null and short texts are unchanged."""
    docs_with_spans = attach_results(docs, duplicate_spans(docs, window))
    return replace_text(
        docs_with_spans, remove_spans(F.col("document.text"), F.col("spans"))
    )
