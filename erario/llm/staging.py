"""Staging tables for an operator's intermediate results, kept in shared storage to survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from urllib.parse import quote

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from erario.files import TemporaryFolder
from erario.scratch import new_scratch_path, get_scratch_root

Stage = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Keep row groups small: a single row can be several megabytes, and readers load a whole row group at once.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 8 << 20,
    "parquet.page.size.row.check.min": 1,
}


def locate_in_task(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path, for tasks that open files directly."""
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe=":/@"))


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write ``rows`` as Parquet to a new directory and return a DataFrame that reads from it.

    Upstream shuffle files are cleaned up immediately rather than at a later garbage collection, so a
    job's peak disk usage is that of its largest step, not the sum of all steps. If the session already
    configures shuffle cleanup, its setting is respected.
    """
    spark = rows.sparkSession
    with ExitStack() as stack:
        if spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
            stack.callback(spark.conf.unset, _SHUFFLE_CLEANUP_SETTING)
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame, label: str) -> DataFrame:
    """Materialise ``rows`` in a scratch table that outlives the operator, because its result still reads from it."""
    return write_table(rows, new_scratch_path(rows.sparkSession, label))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a function that materialises DataFrames in temporary tables, which are deleted on exit."""
    with TemporaryFolder(spark, get_scratch_root(spark)) as folder:
        yield lambda rows: write_table(rows, f"{folder}/{uuid.uuid4().hex}")


@contextmanager
def relay(spark: SparkSession) -> Iterator[Stage]:
    """Like ``workspace``, but for successive versions of one table: each is deleted once the next is written."""
    with ExitStack() as stack:

        def stage_next_version(rows: DataFrame) -> DataFrame:
            with stack.pop_all():
                return stack.enter_context(workspace(spark))(rows)

        yield stage_next_version
