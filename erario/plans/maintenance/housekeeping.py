"""Compact tables to maintain read performance, and identify reclaimable storage."""

from __future__ import annotations

from erario import files
from erario.sources.store import Store
from erario.tables import Table


def compact_table(store: Store, table: Table) -> None:
    """Compact a table into fewer, appropriately sized files. Useful after many small loads."""
    with store.transaction() as transaction:
        transaction.overwrite(table, transaction.read(table, table.traced_columns))


def list_unreferenced_folders(store: Store, table: Table) -> list[str]:
    """List a table's folders that the latest commit doesn't reference: superseded data and output of failed jobs.

    They are safe to delete once all jobs started before that commit have finished and no write is in progress.
    """

    def list_leaf_partitions(folder: str) -> list[str]:
        partition_dirs = [
            f"{folder}/{name}"
            for name in files.list_names(store.spark, folder)
            if "=" in name
        ]
        return [
            leaf
            for path in partition_dirs
            for leaf in list_leaf_partitions(path) or [path]
        ]

    return sorted(
        set(list_leaf_partitions(f"{store.root}/{table.name}"))
        - set(store.snapshot().folders(table))
    )
