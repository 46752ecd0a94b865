"""Near-duplicate documents by SimHash, found through a range join on segment popcounts.

A fingerprint is cut into segments and mapped to the grid point whose coordinates are the segments'
numbers of set bits. Flipping a bit moves that point by one step, so the Manhattan distance of two
points is a lower bound of the fingerprints' bit distance. Points within ``d`` steps of each other
both reach a common cell in about ``d / 2`` steps, which turns the range join into an equi-join on
cells. The pairs that meet are then verified bit by bit.

Copies collapse into one fingerprint before the join. What a cell can hold and how many links a
fingerprint can have are therefore limited by the geometry, not by the size of a group of copies.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_chunks
from erario.llm.documents import select_one_row_per_key, select_keyed_texts
from erario.llm.linking import find_connected_components
from erario.llm.simhash import FINGERPRINT_BITS, hamming_distance, fingerprints
from erario.llm.staging import keep, workspace
from erario.operators.groups import join_group_summary

FINGERPRINTS_PER_TASK = 100_000


def _shingles(text: bytes, length: int) -> Iterable[bytes]:
    words = text.lower().split()
    return map(
        b" ".join, zip(*(words[skip:] for skip in range(min(length, len(words)))))
    )


def compute_document_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Each row's key and the ``fingerprint`` of its word shingles, with A to Z lower-cased and repeats counted.

    A text with fewer words than a shingle is one shingle. A text without words has the fingerprint zero.
    """

    def fingerprint_piece(piece: pa.RecordBatch) -> Columns:
        shingles = (
            _shingles(text, shingle_words)
            for text in piece["text"].cast(pa.large_binary()).to_pylist()
        )
        return {
            "doc_id": piece["doc_id"],
            "text_hash": piece["text_hash"],
            "fingerprint": fingerprints(shingles),
        }

    return map_chunks(
        select_keyed_texts(docs),
        fingerprint_piece,
        "doc_id long, text_hash long, fingerprint long",
    )


def _grid_point(fingerprint: Column, segment_bits: int) -> Column:
    """The segments' popcounts in one number, each in the place of its segment."""
    segments = {
        shift: F.shiftrightunsigned(fingerprint, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )
        for shift in range(0, FINGERPRINT_BITS, segment_bits)
    }
    counts = (
        F.shiftleft(F.bit_count(segment).cast("long"), shift)
        for shift, segment in segments.items()
    )
    return reduce(lambda point, count: point.bitwiseOR(count), counts)


def _neighbouring_cells(point: Column, steps: int, segment_bits: int) -> Column:
    """The grid cells at a Manhattan distance of at most ``steps`` from a point."""

    def along_axis(cell: Column, shift: Column) -> Column:
        count = F.call_function("shiftrightunsigned", cell, shift).bitwiseAND(
            (1 << segment_bits) - 1
        )
        moved = (
            F.greatest(count - 1, F.lit(0)),
            F.least(count + 1, F.lit(segment_bits)),
        )
        return F.array(
            *(
                cell.bitwiseXOR(
                    F.call_function("shiftleft", count.bitwiseXOR(to), shift)
                )
                for to in moved
            )
        )

    def adjacent(cell: Column) -> Column:
        return F.flatten(
            F.transform(
                F.lit(list(range(0, FINGERPRINT_BITS, segment_bits))),
                lambda shift: along_axis(cell, shift),
            )
        )

    cells = F.array(point)
    for _ in range(steps):
        cells = F.array_union(cells, F.flatten(F.transform(cells, adjacent)))
    return cells


def find_close_fingerprint_pairs(
    distinct: DataFrame, max_distance: int = 2, segment_bits: int = 2
) -> DataFrame:
    """The pairs ``(fingerprint, other)`` among distinct fingerprints that differ in at most ``max_distance`` bits.

    ``segment_bits`` changes the cost, never the result. Two-bit segments give the tightest bound: at
    distance 2, one unrelated pair in 2**35 meets. Wider ones send each fingerprint to fewer cells,
    which pays at greater distances.
    """
    if segment_bits not in (2, 4, 8, 16) or max_distance < 0:
        raise ValueError(
            "segments have 2, 4, 8 or 16 bits, and the distance can't be negative"
        )
    # A fingerprint goes to dozens of cells, so its few bytes say nothing about the tasks or the join that it needs.
    n_tasks = max(
        distinct.count() // FINGERPRINTS_PER_TASK + 1,
        distinct.sparkSession.sparkContext.defaultParallelism,
    )
    shares = distinct.select("fingerprint").repartition(n_tasks, "fingerprint")
    points = shares.withColumn("point", _grid_point(F.col("fingerprint"), segment_bits))

    def spread(steps: int) -> DataFrame:
        cells = _neighbouring_cells(F.col("point"), steps, segment_bits)
        return points.select("fingerprint", F.explode(cells).alias("cell"))

    # At an even distance both sides have the same plan, down to their column names, and so share one shuffle.
    near = spread(max_distance // 2).alias("near")
    far = spread(max_distance - max_distance // 2).alias("far")
    met = near.join(far.hint("merge"), "cell").select(
        "near.fingerprint", F.col("far.fingerprint").alias("other")
    )
    verified = (F.col("fingerprint") < F.col("other")) & (
        hamming_distance("fingerprint", "other") <= max_distance
    )
    return met.filter(verified).distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    segment_bits: int = 2,
) -> DataFrame:
    """Each row's key, ``fingerprint`` and ``component_id``: the smallest id among the documents it is linked to.

    Fingerprints link at ``max_distance`` or fewer differing bits, and links are followed through any
    number of documents. Null and empty texts all have the fingerprint zero and so form one group.
    A row without an id links like any other; its ``component_id`` is null if no member has an id.
    """
    prints = keep(compute_document_fingerprints(docs, shingle_words), "fingerprints")
    with workspace(docs.sparkSession) as stage:
        distinct = stage(
            prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
        )
        groups = find_connected_components(
            find_close_fingerprint_pairs(distinct, max_distance, segment_bits)
        )
        members = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
        members = members.withColumn(
            "component", F.coalesce("component", "fingerprint")
        )
        names = members.groupBy("component").agg(
            F.min("first_id").alias("component_id")
        )
        named = keep(
            join_group_summary(members, names, ["component"]).select(
                "fingerprint", "component_id"
            ),
            "groups",
        )
    return join_group_summary(prints, named, ["fingerprint"])


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep the document with the smallest id of each group, and only one row of it if it is repeated.

    Rows without an id give way to a member that has one. In a group of such rows alone, each
    different text stays once.
    """
    groups = find_near_duplicate_groups(docs, shingle_words, max_distance)
    return select_one_row_per_key(
        docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id")))
    )
