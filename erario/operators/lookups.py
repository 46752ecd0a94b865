"""Join facts to a dimension when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_KEY_MIN_ROWS = 100_000
MAX_HOT_KEYS = 1_000


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the most frequent values of ``key``, including null, that have enough rows to overload a task."""
    counts = df.groupBy(key).count().filter(F.col("count") > HOT_KEY_MIN_ROWS)
    return [value for value, _ in counts.orderBy(F.desc("count")).take(MAX_HOT_KEYS)]


def look_up(
    df: DataFrame, dimension: DataFrame, key: str, how: str, hot_keys: Sequence = ()
) -> DataFrame:
    """Inner- or left-join ``dimension`` without shuffling or sorting the rows that have ``hot_keys``.

    The few dimension rows for those keys form a separate table, which Spark can broadcast however large the
    dimension is. All other rows use a regular join, so the result does not depend on ``hot_keys``.
    """
    if not hot_keys:
        return df.join(dimension, key, how)
    is_hot = F.when(F.isnull(key), None in hot_keys).otherwise(
        F.col(key).isin(hot_keys).eqNullSafe(True)
    )
    hot_dimension = df.sparkSession.createDataFrame(
        dimension.filter(is_hot & F.isnotnull(key)).toArrow(), dimension.schema
    )
    return (
        df.filter(is_hot)
        .join(hot_dimension, key, how)
        .unionByName(df.filter(~is_hot).join(dimension, key, how))
    )
