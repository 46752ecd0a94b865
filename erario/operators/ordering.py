"""Row numbers, ranks, lagged values and medians over groups of any size.

A window function sends each group to a single task, which fails when the group is a year, a size
band or the whole table. These operators range-partition and sort the rows instead, process each
partition independently, and adjust the results with statistics from the preceding partitions. Any
collected or broadcast result has at most two rows per partition, regardless of the data.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.groups import join_group_summary
from erario.scratch import checkpoint

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
_ROWS_PER_PARTITION = 1 << 33


def _range_partition(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Range-partition and sort the rows, adding the partition ID (``_slice``) and the row's ``_index`` in it.

    Range boundaries are sampled, so the checkpoint is needed for all consumers to see the same partitions.
    """
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    index = F.monotonically_increasing_id() % _ROWS_PER_PARTITION
    return checkpoint(
        sorted_df.withColumns({"_slice": F.spark_partition_id(), "_index": index})
    )


def _filter_boundary_keys(partitioned: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is the first of some partition. Only these keys can span partitions."""
    boundary_keys = partitioned.filter(F.col("_index") == 0).select(key)
    return partitioned.join(F.broadcast(boundary_keys), key, "left_semi")


def _count_preceding_rows(
    partitioned: DataFrame, key: str, output_col: str
) -> DataFrame:
    preceding_window = (
        Window.partitionBy(key)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = _filter_boundary_keys(partitioned, key).groupBy("_slice", key).count()
    return F.broadcast(
        counts.select(
            "_slice", key, F.sum("count").over(preceding_window).alias(output_col)
        )
    )


def with_global_row_number(
    df: DataFrame, output_col: str, order: Sequence[Column | str], first: int = 1
) -> tuple[DataFrame, int]:
    """Number all rows consecutively in ``order``, which must have no ties. Also return the row count."""
    partitioned = _range_partition(df, order)
    partition_sizes = dict(partitioned.groupBy("_slice").count().collect())
    partition_offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=first,
    )
    row_number = F.expr(
        f"array({', '.join(map(str, partition_offsets))})[_slice] + _index"
    )
    return partitioned.withColumn(output_col, row_number).drop("_slice", "_index"), sum(
        partition_sizes.values()
    )


def with_offsets(
    df: DataFrame, output_col: str, size_col: str, order: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add the cumulative sum of ``size_col`` in ``order``, excluding the current row. Also return the total."""
    partitioned = _range_partition(df, order)
    partition_sums = dict(partitioned.groupBy("_slice").sum(size_col).collect())
    partition_offsets = accumulate(
        (partition_sums.get(i, 0) for i in range(max(partition_sums, default=0))),
        initial=0,
    )
    local_offset = F.sum(size_col).over(
        Window.partitionBy("_slice").orderBy("_index")
    ) - F.col(size_col)
    offset = (
        F.expr(f"array({', '.join(map(str, partition_offsets))})[_slice]")
        + local_offset
    )
    return partitioned.withColumn(output_col, offset).drop("_slice", "_index"), sum(
        partition_sums.values()
    )


def with_row_number(
    df: DataFrame,
    output_col: str,
    order: Sequence[Column | str],
    by: Sequence[str] = (),
) -> DataFrame:
    """Number the rows of each group from 1 in ``order``, which must have no ties within a group."""
    if not by:
        return with_global_row_number(df, output_col, order)[0]
    partitioned = _range_partition(df, [*by, *order]).withColumn(
        "_group", F.struct(*by)
    )
    local_row_number = F.row_number().over(
        Window.partitionBy("_slice", *by).orderBy("_index")
    )
    return (
        partitioned.withColumn(output_col, local_row_number)
        .join(
            _count_preceding_rows(partitioned, "_group", "_before"),
            ["_slice", "_group"],
            "left",
        )
        .select(
            *df.columns, (F.col(output_col) + F.zeroifnull("_before")).alias(output_col)
        )
    )


def with_rank(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Rank rows within each group by ``value_col`` descending. Ties share a rank.

    ``identity`` distinguishes tied rows, so that a heavily skewed value is still spread across partitions.
    """
    partitioned = _range_partition(df, [*by, F.desc(value_col), *identity])
    partitioned = partitioned.withColumns(
        {"_group": F.struct(*by), "_tie": F.struct(*by, value_col)}
    )
    local_rank = F.rank().over(
        Window.partitionBy("_slice", *by).orderBy(F.desc(value_col))
    )
    return (
        partitioned.withColumn(output_col, local_rank)
        .join(
            _count_preceding_rows(partitioned, "_group", "_before"),
            ["_slice", "_group"],
            "left",
        )
        .join(
            _count_preceding_rows(partitioned, "_tie", "_tied"),
            ["_slice", "_tie"],
            "left",
        )
        .select(
            *df.columns,
            (F.col(output_col) + F.zeroifnull("_before") - F.zeroifnull("_tied")).alias(
                output_col
            ),
        )
    )


def with_previous_value(
    df: DataFrame, output_col: str, value_col: str, by: Sequence[str]
) -> DataFrame:
    """Add the next lower ``value_col`` in each row's group, or null for the first row. Values must be unique."""
    partitioned = _range_partition(df, [*by, value_col]).withColumn(
        "_group", F.struct(*by)
    )
    last_values = (
        _filter_boundary_keys(partitioned, "_group")
        .groupBy("_slice", "_group")
        .agg(F.max(value_col).alias("_last"))
    )
    lagged_last_values = last_values.withColumn(
        "_last", F.lag("_last").over(Window.partitionBy("_group").orderBy("_slice"))
    )
    return (
        partitioned.withColumn(
            output_col,
            F.lag(value_col).over(Window.partitionBy("_slice", *by).orderBy(value_col)),
        )
        .join(F.broadcast(lagged_last_values), ["_slice", "_group"], "left")
        .select(*df.columns, F.coalesce(output_col, "_last").alias(output_col))
    )


def compute_exact_medians(
    df: DataFrame,
    output_col: str,
    value_col: str,
    by: Sequence[str],
    identity: Sequence[str],
) -> DataFrame:
    """Return one row per group with the median of its non-null values.

    The built-in ``median`` buffers all of a group's values in one task, so this averages the middle rows instead.
    """
    values = df.filter(F.col(value_col).isNotNull()).select(*by, value_col, *identity)
    numbered = with_row_number(values, "_place", [value_col, *identity], by)
    with_group_size = join_group_summary(
        numbered, values.groupBy(*by).agg(F.count("*").alias("_size")), by
    )
    is_middle_row = F.abs(F.col("_place") * 2 - F.col("_size") - 1) <= 1
    return (
        with_group_size.filter(is_middle_row)
        .groupBy(*by)
        .agg(F.avg(value_col).alias(output_col))
    )
