"""Expand rows across the years or periods of a calendar."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cross_join_periods(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Cross-join ``df`` with the distinct rows of ``periods``.

    The rows are hashed into blocks and the calendar is replicated for each block, so neither side
    has to fit on one machine. Each block gets its own partition: otherwise Spark would size the
    partitions by the two small inputs and compute the entire product in a single task.
    """
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    replicated = periods.distinct().withColumn(
        "_block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    salted = df.withColumn("_block", F.pmod(F.hash(*df.columns), n_blocks))
    # Repartition both sides: either may be broadcast, and the other then determines the parallelism.
    salted, replicated = (
        side.repartitionById(n_blocks, "_block") for side in (salted, replicated)
    )
    return salted.join(replicated, "_block").drop("_block")
