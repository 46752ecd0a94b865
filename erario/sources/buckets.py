"""Hash bucketing for stored tables, which limits how much data an update rewrites.

The bucket is a regular partition column, e.g. ``id_tempo=202301/bucket=5-of-8``. A table's bucket count
doubles whenever its largest partition exceeds the target size per bucket; single-bucket tables omit this
partition level. Doubling requires no rewrite: counts are powers of two, so a key's bucket out of 16 also
determines its bucket out of 8, and older, coarser folders are split on their next update.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from erario.tables import Table

BUCKET_COLUMN = "bucket"
BUCKET_BYTES_SETTING = "spark.erario.store.bucketBytes"
DEFAULT_BUCKET_BYTES = 32 << 20
MAX_BUCKETS = 1024

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class FolderScope(NamedTuple):
    """The partition and bucket that a folder covers."""

    partition: int | None
    bucket: int
    n_buckets: int


def parse_folder_scope(table: Table, folder: str) -> FolderScope:
    """Parse the partition value, bucket ID and bucket count from a folder path."""
    partition_spec = dict(segment.split("=") for segment in folder.split("/"))
    partition = partition_spec.get(table.partition_by, _NULL_PARTITION)
    bucket, n_buckets = map(
        int, partition_spec.get(BUCKET_COLUMN, "0-of-1").split("-of-")
    )
    return FolderScope(
        None if partition == _NULL_PARTITION else int(partition), bucket, n_buckets
    )


def bucket_id_column(table: Table, n_buckets: int) -> Column:
    """Return an expression for each row's bucket ID."""
    if n_buckets == 1:
        return F.lit(0)
    return F.pmod(
        F.xxhash64(F.col(table.bucket_by).cast(table.field(table.bucket_by).type)),
        n_buckets,
    )


def bucket_name_column(table: Table, n_buckets: int) -> Column:
    """Return an expression for each row's ``bucket`` partition value, e.g. ``5-of-8``."""
    return F.concat(
        bucket_id_column(table, n_buckets).cast("string"), F.lit(f"-of-{n_buckets}")
    )


def compute_bucket_count(spark: SparkSession, partition_bytes: float) -> int:
    """Return the number of buckets needed for a partition of the given size."""
    bucket_bytes = int(spark.conf.get(BUCKET_BYTES_SETTING, str(DEFAULT_BUCKET_BYTES)))
    n_buckets = 1
    while n_buckets < MAX_BUCKETS and n_buckets * bucket_bytes < partition_bytes:
        n_buckets *= 2
    return n_buckets


def get_max_partition_bytes(table: Table, folder_bytes: Mapping[str, int]) -> int:
    """Return the size in bytes of the table's largest partition."""
    partition_sizes = Counter()
    for folder, size in folder_bytes.items():
        partition_sizes[parse_folder_scope(table, folder).partition] += size
    return max(partition_sizes.values(), default=0)


def prune_folders(
    table: Table, folders: Iterable[str], targets: Collection[tuple[int | None, int]]
) -> list[str]:
    """Return the folders that may contain rows for the (partition, bucket ID) pairs in ``targets``.

    A partition of None matches any partition. Bucket IDs are relative to the table's highest bucket count.
    """
    scopes = {folder: parse_folder_scope(table, folder) for folder in folders}
    bucket_counts = {scope.n_buckets for scope in scopes.values()}
    target_scopes = {
        FolderScope(partition, bucket % n, n)
        for partition, bucket in targets
        for n in bucket_counts
    }
    return [
        folder
        for folder, scope in scopes.items()
        if {scope, scope._replace(partition=None)} & target_scopes
    ]
