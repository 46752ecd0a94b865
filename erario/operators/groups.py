"""Skew-tolerant per-group operations that never collect a whole group in one task."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_FILTER_BITS = 1 << 25

# A full response takes several kilobytes in memory.
WIDE_ROWS_PER_TASK = 20_000
# Smaller partitions would also cost memory: Spark buffers rows when shuffling into more than 200 partitions.
NARROW_ROWS_PER_TASK = 250_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order``.

    Spark applies the row number limit both before and after the shuffle, so each map task
    writes only one row per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        df.withColumn("_place", row_number).filter(F.col("_place") == 1).drop("_place")
    )


def _repartition_by_row_count(
    df: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    rows_per_task: int = WIDE_ROWS_PER_TASK,
) -> DataFrame:
    """Repartition by key, sizing partitions from ``n_rows`` instead of the compressed size Spark would use."""
    n_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(n_rows / rows_per_task),
    )
    return df.repartition(n_partitions, *keys)


def deduplicate_wide_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Apply ``first_per_key`` to wide rows. Keys are counted first, and if all are unique, the rows aren't shuffled.

    Otherwise the rows are sorted in fixed-size partitions. If a hot key would overflow its partition, the rows are
    first deduplicated within each input partition.
    """
    n_rows, max_rows_per_key = (
        df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
    )
    if not n_rows or max_rows_per_key == 1:
        return df
    if max_rows_per_key > WIDE_ROWS_PER_TASK:
        salted = df.withColumn("_origin", F.spark_partition_id())
        salted_keys = [*keys, "_origin"]
        df = first_per_key(
            _repartition_by_row_count(salted, salted_keys, n_rows), salted_keys, order
        ).drop("_origin")
    return first_per_key(_repartition_by_row_count(df, keys, n_rows), keys, order)


def left_hash_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Left-join ``right`` to the ``n_rows`` narrow rows of ``left``, on keys that are nearly unique on both sides.

    A shuffled hash join avoids sorting: each task hashes a fixed-size partition of ``left`` and streams ``right``.
    """
    build_side, stream_side = (
        _repartition_by_row_count(side, keys, n_rows, NARROW_ROWS_PER_TASK)
        for side in (left, right)
    )
    return build_side.hint("shuffle_hash").join(stream_side, list(keys), "left")


def bloom_prefilter(df: DataFrame, members: DataFrame) -> DataFrame:
    """Keep the rows that match ``members`` on all of its columns, plus some false positives.

    Use this to prune wide rows before an exact join. The broadcast bitmap has a fixed size, so more
    members only raise the false positive rate.
    """
    values = (F.col(field.name).try_cast(field.dataType) for field in members.schema)
    slot = F.pmod(F.xxhash64(*values), _FILTER_BITS)
    word_index = F.shiftright(slot, 6)
    bit_index = (slot % 64).cast("int")
    by_word = members.select(
        word_index.alias("_word"), bit_index.alias("_bit")
    ).groupBy("_word")
    bitmap = F.broadcast(
        by_word.agg(F.expr("bit_or(shiftleft(1L, _bit))").alias("_bits"))
    )
    return df.join(
        bitmap,
        (word_index == F.col("_word")) & (F.getbit("_bits", bit_index) == 1),
        "left_semi",
    )


def join_group_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join each row to its group's row in ``summary``, using null-safe key equality.

    Adaptive query execution splits a skewed key across tasks only if the join has its own shuffles,
    not shared with an upstream or downstream aggregation. Joining on a struct of the keys ensures this.
    """
    keyed_summary = summary.withColumn("_group", F.struct(*keys)).drop(*keys)
    return (
        df.withColumn("_group", F.struct(*keys))
        .join(keyed_summary, "_group", "left")
        .drop("_group")
    )


def with_membership_flag(df: DataFrame, flag_col: str, members: DataFrame) -> DataFrame:
    """Flag the rows that match ``members`` on all of its columns. ``members`` must have no duplicates."""
    joined = join_group_summary(
        df, members.withColumn(flag_col, F.lit(True)), members.columns
    )
    return joined.withColumn(flag_col, F.isnotnull(flag_col))


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows, or global aggregates if ``keys`` is empty.

    Unlike a window function, this uses map-side partial aggregation. It reads ``df`` twice, so
    checkpoint it first if it is expensive to compute.
    """
    if not keys:
        totals = df.agg(F.struct(*aggregates)).scalar()
        return df.withColumn("_totals", totals).select(*df.columns, "_totals.*")
    return join_group_summary(df, df.groupBy(*keys).agg(*aggregates), keys)


def filter_with_fallback(
    df: DataFrame, condition: Column, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows that match ``condition``. Groups with no match keep all their rows, flagged as ``fallback``."""
    flagged = with_group_aggregates(
        df, keys, (F.count_if(condition) == 0).alias("fallback")
    )
    return flagged.filter(condition | F.col("fallback"))
