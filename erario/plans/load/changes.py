"""Apply incremental updates to stored tables, rewriting only the affected buckets.

Re-reading a source mostly yields unchanged rows. These must not be rewritten, but their ``load_seq`` must be
tracked, or a late-arriving older response would overwrite them. It is stored in a narrow version log instead.
"""

from __future__ import annotations

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.operators.upsert import get_pending_changes, upsert
from erario.scratch import staged
from erario.sources.buckets import parse_folder_scope
from erario.sources.store import BucketSlice, Snapshot, Transaction
from erario.tables import Table, confirmations_table

# A log bucket is compacted to one row per key once it has this many folders.
FOLDERS_BEFORE_FOLDING = 16


def get_latest_versions(log: DataFrame, name: str = "load_seq") -> DataFrame:
    """Return the highest ``load_seq`` per key in a version log. All other columns form the key."""
    return log.groupBy(*(column for column in log.columns if column != "load_seq")).agg(
        F.max("load_seq").alias(name)
    )


def log_versions(transaction: Transaction, log: BucketSlice, rows: DataFrame) -> None:
    """Append rows to their slice of a version log, compacting it as needed so reads never scan the full history."""
    folder_counts = Counter(
        parse_folder_scope(log.table, folder) for folder in log.folders
    )
    if max(folder_counts.values(), default=0) < FOLDERS_BEFORE_FOLDING:
        transaction.append(log.table, rows)
    else:
        transaction.replace(
            log,
            get_latest_versions(log.rows.unionByName(rows.select(*log.table.columns))),
        )


def _with_confirmed_versions(
    table: Table, rows: DataFrame, log: DataFrame
) -> DataFrame:
    joined = rows.join(get_latest_versions(log, "confirmed"), list(table.key), "left")
    return joined.select(
        *table.columns, F.greatest("load_seq", "confirmed").alias("load_seq")
    )


def read_with_versions(snapshot: Snapshot, table: Table) -> DataFrame:
    """Read a dimension with the ``load_seq`` of the latest response that wrote or confirmed each row."""
    return _with_confirmed_versions(
        table,
        snapshot.read(table, table.traced_columns),
        snapshot.read(confirmations_table(table)),
    )


def write_rows(
    transaction: Transaction, table: Table, rows: DataFrame, count: int
) -> None:
    """Upsert ``count`` complete rows by key, rewriting only the affected buckets."""
    if count:
        transaction.make_room(table, rows, at_most=count)
        bucket_slice = transaction.locate(table, rows)
        transaction.replace(bucket_slice, upsert(bucket_slice.rows, rows, table.key))


def upsert_dimension(
    transaction: Transaction, table: Table, updates: DataFrame
) -> None:
    """Upsert one row per key into a dimension, changing only the columns present in ``updates``.

    Reads only the buckets for these keys, and rewrites only those with new or changed rows.
    """
    existing = transaction.locate(table, updates).rows
    log = transaction.locate(confirmations_table(table), updates)
    if log.folders:
        existing = _with_confirmed_versions(table, existing, log.rows)
    defaults = {field.name: field.default for field in table.fields}
    version_column = "load_seq" if "load_seq" in updates.columns else None
    with staged(
        get_pending_changes(
            existing, updates, table.key, defaults=defaults, version=version_column
        )
    ) as pending:
        n_changed, n_unchanged = pending.selectExpr(
            "count_if(changed)", "count_if(NOT changed)"
        ).first()
        writes = [
            partial(
                write_rows, transaction, table, pending.filter("changed"), n_changed
            )
        ]
        if n_unchanged:
            writes.append(
                partial(log_versions, transaction, log, pending.filter("NOT changed"))
            )
        run_concurrently(transaction.spark, *writes)


def remove_rows(transaction: Transaction, table: Table, keys: DataFrame) -> None:
    """Delete rows that match ``keys`` on all of its columns, rewriting only the affected buckets."""
    if transaction.has(table) and not keys.isEmpty():
        bucket_slice = transaction.locate(table, keys)
        transaction.replace(
            bucket_slice, bucket_slice.rows.join(keys, keys.columns, "left_anti")
        )
