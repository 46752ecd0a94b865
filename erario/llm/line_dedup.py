"""Fuzzy line deduplication: keep only the first occurrence of each group of similar lines in the corpus.

A line is normalised by lower-casing it and replacing digits with 0 and punctuation with spaces. Two
normalised lines are similar if they are equal or their edit similarity reaches a threshold. Groups
are the transitive closure of that relation.

Exact duplicates are removed before any comparison. The distinct lines are joined on the pigeonhole blocks
of their SimHash fingerprints, and the candidate pairs are verified by exact edit distance. To avoid all-pairs
comparison within a large cluster of variants, adjacent lines in a bucket are linked first. After that, only
the pairs that still span different groups are verified.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.arrays import let
from erario.llm.batches import Columns, expand_ranges, map_chunks, sizes_to_offsets
from erario.llm.crowds import find_adjacent_pairs, find_hot_bucket_links
from erario.llm.documents import (
    KEY,
    left_join_results,
    select_keyed_texts,
    attach_results,
    replace_text,
)
from erario.llm.edit_join import find_cross_group_links
from erario.llm.edit_similarity import is_similar
from erario.llm.linking import find_connected_components
from erario.llm.pigeonhole import SKETCH_COLUMNS, meetings
from erario.llm.sparse_simhash import SKETCH_BITS
from erario.llm.staging import Stage, keep, workspace
from erario.llm.words import WORD_PATTERN, split_words
from erario.operators.groups import first_per_key, union_all

# Punctuation and spaces from Latin-1, the General Punctuation block and CJK text.
_UNICODE_PUNCTUATION = (
    r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{303F}\x{FF01}-\x{FF0F}]"
)
_ASCII_FOLDING = bytes.maketrans(
    (string.digits + string.punctuation).encode(),
    b"0" * len(string.digits) + b" " * len(string.punctuation),
)

# Columns that identify one occurrence of a line, in sort order.
_LINE_POSITION_COLUMNS = (*KEY, "line_no")
_PAIR_ID_COLUMNS = ("line_id", "other_line_id")


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and candidate search settings for fuzzy line matching.

    Two lines are similar if ``1 - edit_distance / longer_length`` is at least ``min_similarity``. They are
    compared if their fingerprints share a block and differ in at most ``max_bit_share`` of the sketch bits.
    This finds nearly all lines with changed words, but misses some one- or two-word lines and lines with an edit
    in most words. ``exhaustive`` also compares all other pairs, in time quadratic in the number of distinct lines.
    """

    min_similarity: float = 0.8
    max_bit_share: float = 1 / 3
    exhaustive: bool = False

    def __post_init__(self):
        if not (0 < self.min_similarity <= 1 and 0 <= self.max_bit_share <= 1):
            raise ValueError(
                "the similarity and the share of bits must lie between 0 and 1"
            )

    @property
    def max_bits(self) -> int:
        """Maximum Hamming distance between the sketches of a candidate pair."""
        return int(self.max_bit_share * SKETCH_BITS)


def normalise(lines: pa.Array) -> pa.Array:
    """Lower-case the lines, replace each digit with 0, and collapse runs of punctuation and whitespace to one space."""
    cleaned = pc.replace_substring_regex(
        pc.utf8_lower(lines), _UNICODE_PUNCTUATION, " "
    )
    words, word_counts = split_words(cleaned, _ASCII_FOLDING)
    return pc.binary_join(
        pa.ListArray.from_arrays(sizes_to_offsets(word_counts), words),
        pa.scalar(" ", words.type),
    )


def _normalise_chunk_lines(piece: pa.RecordBatch) -> Columns:
    lines = pc.split_pattern(piece["text"], "\n")
    line_counts = lines.value_lengths().to_numpy()
    keys = {name: np.repeat(piece[name].to_numpy(), line_counts) for name in KEY}
    return {
        **keys,
        "line_no": expand_ranges(0, line_counts),
        "line": normalise(lines.flatten()),
    }


def _distinct_lines(texts: DataFrame) -> DataFrame:
    """Return each distinct normalised ``line`` with its first position and a ``line_id``. All empty lines are kept."""
    occurrences = map_chunks(
        texts,
        _normalise_chunk_lines,
        "doc_id long, text_hash long, line_no int, line string",
    )
    dedup_keys = {
        "digest": F.xxhash64("line"),
        "own_place": F.when(F.col("line") == "", F.struct(*_LINE_POSITION_COLUMNS)),
    }
    first_occurrences = first_per_key(
        occurrences.withColumns(dedup_keys),
        [*dedup_keys, "line"],
        _LINE_POSITION_COLUMNS,
    )
    line_id = F.monotonically_increasing_id().alias("line_id")
    return first_occurrences.select(
        *_LINE_POSITION_COLUMNS, "line", F.isnull("own_place").alias("worded"), line_id
    )


def _verify_candidate_pairs(
    pairs: DataFrame, lines: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    pairs = pairs.select(
        F.least(*_PAIR_ID_COLUMNS).alias(_PAIR_ID_COLUMNS[0]),
        F.greatest(*_PAIR_ID_COLUMNS).alias(_PAIR_ID_COLUMNS[1]),
    ).distinct()
    line_pairs = pairs.join(lines, "line_id").join(
        lines.toDF("other_line_id", "other_line"), "other_line_id"
    )
    return line_pairs.filter(
        is_similar(F.col("line"), F.col("other_line"), similarity.min_similarity)
    ).select(*_PAIR_ID_COLUMNS)


def _with_group(rows: DataFrame, components: DataFrame, side: str = "") -> DataFrame:
    joined = rows.join(
        components.toDF(f"{side}line_id", "component"), f"{side}line_id", "left"
    )
    return joined.select(
        *rows.columns, F.coalesce("component", f"{side}line_id").alias(f"{side}group")
    )


def _group_similar_lines(
    lines: DataFrame, similarity: LineSimilarity, stage: Stage
) -> DataFrame:
    """Return the position and ``group`` of each distinct line that was compared with another line."""
    candidates = stage(meetings(lines, similarity.min_similarity, similarity.max_bits))
    pairs = (
        candidates.filter(F.isnull("bucket"))
        .groupBy(*_PAIR_ID_COLUMNS)
        .agg(F.bool_or("nearest").alias("nearest"))
    )
    hot_bucket_members = candidates.filter(F.isnotnull("bucket")).select(
        "line_id", "bucket", *SKETCH_COLUMNS
    )
    candidate_lines = lines
    if not similarity.exhaustive:
        candidate_ids = stage(
            candidates.select(
                F.explode(F.array(*_PAIR_ID_COLUMNS)).alias("line_id")
            ).distinct()
        )
        candidate_lines = stage(lines.join(candidate_ids, "line_id", "left_semi"))

    texts = candidate_lines.select("line_id", "line").hint("merge")
    adjacent_pairs = (
        pairs.filter("nearest")
        .select(*_PAIR_ID_COLUMNS)
        .union(find_adjacent_pairs(hot_bucket_members, similarity.max_bits))
    )
    components = find_connected_components(
        _verify_candidate_pairs(adjacent_pairs, texts, similarity)
    )
    if similarity.exhaustive:
        cross_group_links = find_cross_group_links(
            _with_group(candidate_lines, components), similarity.min_similarity, stage
        )
    else:
        remaining_pairs = _with_group(
            _with_group(pairs.filter("NOT nearest"), components), components, "other_"
        )
        labelled_members = stage(_with_group(hot_bucket_members, components))
        cross_group_links = _verify_candidate_pairs(
            remaining_pairs.filter(F.col("group") != F.col("other_group")),
            texts,
            similarity,
        ).union(
            find_hot_bucket_links(
                labelled_members,
                texts,
                similarity.min_similarity,
                similarity.max_bits,
                stage,
            )
        )
    return _with_group(
        candidate_lines.drop("line"),
        find_connected_components(components.union(cross_group_links)),
    )


def kept_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the key and zero-based ``kept_lines`` numbers of each document that retains at least one line.

    A group's first occurrence is the earliest line of the document with the smallest id. Lines that
    normalise to an empty string, such as blank lines and horizontal rules, never count as duplicates. Rows
    with a null id can't be ordered and are excluded. Lines are compared in full, regardless of length. This
    takes linear time when their words align, and otherwise several seconds per pair at 100,000 characters.
    """
    with workspace(docs.sparkSession) as stage:
        lines = stage(
            _distinct_lines(select_keyed_texts(docs).filter(F.isnotnull("doc_id")))
        )
        groups = _group_similar_lines(lines.filter("worded"), similarity, stage)
        lines_by_role = {
            "first": lines,
            "compared": groups,
            "leading": first_per_key(groups, ["group"], _LINE_POSITION_COLUMNS),
        }
        positions = union_all(
            df.select(*_LINE_POSITION_COLUMNS, F.lit(role).alias("role"))
            for role, df in lines_by_role.items()
        )
        first_occurrences, compared, representatives = (
            F.collect_list(F.when(F.col("role") == role, F.col("line_no")))
            for role in lines_by_role
        )
        # A document's lines are spread across partitions, so partial aggregation before the shuffle would not help.
        by_document = positions.repartition(*KEY).groupBy(*KEY)
        return keep(
            by_document.agg(
                F.concat(
                    F.array_except(first_occurrences, compared), representatives
                ).alias("kept_lines")
            ),
            "lines",
        )


def line_count(text: Column | str) -> Column:
    """Count the lines in a text as the number of line feeds plus one."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"))) + 1


def removed_lines(n_lines: Column) -> Column:
    """Return the line numbers to remove, or null if there are none. Requires ``doc_id`` and ``kept_lines`` columns."""
    kept_line_numbers = F.coalesce("kept_lines", F.array())
    has_removed_lines = F.isnotnull("doc_id") & (F.size(kept_line_numbers) < n_lines)
    return F.when(
        has_removed_lines,
        F.array_except(F.sequence(F.lit(0), n_lines - 1), kept_line_numbers),
    )


def find_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return the key and ``removed_lines`` numbers of each document that has lines outside its ``kept_lines``."""
    line_counts = (
        select_keyed_texts(docs)
        .select(*KEY, line_count("text").alias("n_lines"))
        .distinct()
    )
    results = left_join_results(line_counts, kept_lines(docs, similarity)).withColumn(
        "removed_lines", removed_lines(F.col("n_lines"))
    )
    return results.filter(F.isnotnull("removed_lines")).select(*KEY, "removed_lines")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given lines from a text. The text is unchanged if ``line_numbers`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        kept_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.concat_ws(
            "\n", F.transform(kept_line_numbers, lambda line_no: lines[line_no])
        )

    return F.when(F.isnull(line_numbers), text).otherwise(
        let(F.split(text, "\n"), join_remaining_lines)
    )


def drop_repeated_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    drop_emptied: bool = False,
) -> DataFrame:
    """Remove the lines reported by ``find_repeated_lines`` from each document. Null and empty texts are unchanged.

    With ``drop_emptied``, a document is dropped if the removal leaves only whitespace.
    """
    results = attach_results(docs, kept_lines(docs, similarity))
    results = results.withColumn(
        "removed_lines", removed_lines(line_count("document.text"))
    )
    results = results.withColumn(
        "rest", remove_lines(F.col("document.text"), F.col("removed_lines"))
    )
    if drop_emptied:
        results = results.filter(
            F.isnull("removed_lines") | F.col("rest").rlike(WORD_PATTERN)
        )
    return replace_text(results, F.col("rest"))
