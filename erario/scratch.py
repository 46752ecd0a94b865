"""Checkpoint and stage intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from erario.files import TemporaryFolder

# Writes a DataFrame, optionally partitioned by a column, and returns a DataFrame that reads it back.
StageFn = Callable[..., DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without."""
    sc = spark.sparkContext
    scratch_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not scratch_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        scratch_dir = tempfile.mkdtemp(prefix="erario-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the scratch directory."""
    return f"{get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def staging(spark: SparkSession) -> Iterator[StageFn]:
    """Yield a function that stages DataFrames as temporary Parquet tables until the context exits.

    Use this for large results consumed by several writes: each one benefits from column and
    partition pruning, and the optimizer gets accurate size statistics.
    """
    with TemporaryFolder(spark, get_scratch_root(spark)) as staging_dir:

        def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            partition_columns = [partition_by] if partition_by else []
            (
                rows.hint("rebalance", *partition_columns)
                if partition_columns
                else rows
            ).write.partitionBy(*partition_columns).parquet(path)
            return rows.sparkSession.read.schema(rows.schema).parquet(path)

        yield stage


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Stage a single DataFrame until the context exits. See ``staging``."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)
