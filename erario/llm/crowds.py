"""Link similar lines within hot buckets, which are too large for an all-pairs self-join.

Each member is first paired only with the next one, which already connects most of a near-duplicate cluster.
Lines outside the bucket's largest group are then compared with all members. This runs in tiles of bounded
size, so the candidate pairs are never materialized as rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_batches, map_groups
from erario.llm.edit_similarity import max_allowed_edits, are_within
from erario.llm.pigeonhole import SKETCH_COLUMNS
from erario.llm.staging import Stage
from erario.operators.groups import join_group_summary

TILE_SIZE = 1024


def _stack_sketches(members: pa.RecordBatch) -> np.ndarray:
    return np.stack([members[column].to_numpy() for column in SKETCH_COLUMNS]).view(
        np.uint64
    )


def _pair_adjacent_members(
    batches: Iterator[pa.RecordBatch], max_bits: int
) -> Iterator[Columns]:
    for batch in batches:
        sketches = _stack_sketches(batch)
        ids = batch["line_id"].to_numpy()
        is_close = (
            np.bitwise_count(sketches[:, 1:] ^ sketches[:, :-1]).sum(axis=0) <= max_bits
        )
        is_candidate = is_close & (np.diff(batch["bucket"].to_numpy()) == 0)
        yield {
            "line_id": ids[:-1][is_candidate],
            "other_line_id": ids[1:][is_candidate],
        }


def find_adjacent_pairs(members: DataFrame, max_bits: int) -> DataFrame:
    """Pair each bucket member with the next one if their sketches differ in at most ``max_bits`` bits.

    Range partitioning splits a hot bucket across tasks, and ties are broken differently in each bucket.
    """
    sort_keys = "bucket", *SKETCH_COLUMNS, F.xxhash64("bucket", "line_id")
    sorted_members = members.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return map_batches(
        sorted_members,
        partial(_pair_adjacent_members, max_bits=max_bits),
        "line_id long, other_line_id long",
    )


def assign_tiles(members: DataFrame, stage: Stage, side: int = TILE_SIZE) -> DataFrame:
    """Assign lines to tiles so that any two in the same ``bucket`` but different ``group`` values share a ``tile``.

    One of the two is an outlier, flagged as ``stray``: a line outside the bucket's ``largest`` group. A bucket
    with a single group therefore has no tiles. A tile has about ``side`` outlier rows and as many member rows,
    regardless of the bucket size.
    """
    group_sizes = members.groupBy("bucket", "group").count()
    bucket_stats = group_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest"),
        F.ceil((F.sum("count") - F.max("count")) / side).alias("n_rows"),
        F.ceil(F.sum("count") / side).alias("n_columns"),
    )
    multi_group_members = stage(
        join_group_summary(members, bucket_stats, ["bucket"]).filter(
            F.col("n_rows") > 0
        )
    )

    def replicate_to_tiles(
        lines: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        lines = lines.withColumn(
            hash_axis, F.pmod(F.xxhash64("line_id"), F.col(f"n_{hash_axis}s"))
        )
        lines = lines.withColumn(
            replicate_axis,
            F.explode(F.sequence(F.lit(0), F.col(f"n_{replicate_axis}s") - 1)),
        )
        tile = F.xxhash64("bucket", "row", "column").alias("tile")
        return lines.select(
            *members.columns, "largest", tile, F.lit(hash_axis == "row").alias("stray")
        )

    outliers = multi_group_members.filter(F.col("group") != F.col("largest"))
    return replicate_to_tiles(outliers, hash_axis="row", replicate_axis="column").union(
        replicate_to_tiles(
            multi_group_members, hash_axis="column", replicate_axis="row"
        )
    )


def _search_tile(
    key: tuple[int, int],
    batches: Iterator[pa.RecordBatch],
    min_similarity: float,
    max_bits: int,
) -> Iterator[Columns]:
    """Yield the group links in one tile, checking the closest pairs first and skipping groups already linked."""
    (_, bucket), rows = key, pa.concat_batches(list(batches))
    outliers = rows.filter(rows["stray"])
    members = rows.filter(pc.invert(rows["stray"]))
    groups = np.concatenate([outliers["group"], members["group"]])
    outlier_groups, member_groups = np.split(groups, [len(outliers)])
    lengths = (
        pc.utf8_length(outliers["line"]).to_numpy()[:, None],
        pc.utf8_length(members["line"]).to_numpy(),
    )
    max_edits = max_allowed_edits(np.maximum(*lengths), min_similarity)
    hamming_distances = np.bitwise_count(
        _stack_sketches(outliers)[:, :, None] ^ _stack_sketches(members)[:, None]
    ).sum(axis=0)
    is_canonical_pair = (member_groups == rows["largest"][0].as_py()) | (
        member_groups > outlier_groups[:, None]
    )
    is_candidate = (
        is_canonical_pair
        & (hamming_distances <= max_bits)
        & (np.abs(np.subtract(*lengths)) <= max_edits)
    )
    pairs = np.argwhere(is_candidate)[
        np.argsort(hamming_distances[is_candidate], kind="stable")
    ]
    for i, j in pairs.tolist():
        group = int(outlier_groups[i])
        other_group = int(member_groups[j])
        # Lines that share several hot buckets are compared only in the one with the lowest id.
        if group != other_group and bucket == min(
            {*outliers["all"][i].as_py()} & {*members["all"][j].as_py()}
        ):
            if are_within(
                outliers["line"][i].as_py(),
                members["line"][j].as_py(),
                int(max_edits[i, j]),
            ):
                groups[groups == other_group] = group
                yield {"group": [group], "other_group": [other_group]}


def find_hot_bucket_links(
    members: DataFrame,
    lines: DataFrame,
    min_similarity: float,
    max_bits: int,
    stage: Stage,
    side: int = TILE_SIZE,
) -> DataFrame:
    """Return enough ``(group, other_group)`` edges to connect all similar lines with close sketches in a ``bucket``.

    ``members`` holds each ``line_id`` with its sketch and known ``group``; ``lines`` holds its text.
    """
    tile_assignments = F.collect_list(
        F.struct("tile", "bucket", "largest", "stray")
    ).alias("seats")
    assigned_lines = (
        assign_tiles(members, stage, side)
        .groupBy("line_id", "group", *SKETCH_COLUMNS)
        .agg(tile_assignments)
        .join(lines, "line_id")
    )
    lines_with_buckets = assigned_lines.select(
        "group",
        *SKETCH_COLUMNS,
        "line",
        F.array_distinct("seats.bucket").alias("all"),
        "seats",
    )
    search = partial(_search_tile, min_similarity=min_similarity, max_bits=max_bits)
    tile_rows = lines_with_buckets.select("*", F.inline("seats")).drop("seats")
    return map_groups(
        tile_rows, ["tile", "bucket"], search, "group long, other_group long"
    )
