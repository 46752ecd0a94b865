"""Access to data directories, which hold either an export (one ``<table>.parquet`` per table) or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.scratch import new_scratch_path
from erario.sources.store import Store
from erario.tables import FOLDED_KEYS_MARKER, STAR_TABLES, Table


def _export_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read tables with their declared schemas. For a store, star schema tables come from the latest commit."""
    snapshot = Store(spark, str(data_dir)).snapshot()
    return [
        (
            snapshot.read(table)
            if snapshot.version and table in STAR_TABLES
            else spark.read.schema(table.schema).parquet(_export_path(data_dir, table))
        )
        for table in tables
    ]


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read one table with its declared schema."""
    return read_tables(spark, data_dir, table)[0]


def create_scratch_store(spark: SparkSession) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, new_scratch_path(spark, "store"))


def working_copy(spark: SparkSession, data_dir: str) -> Store:
    """Clone the star schema in ``data_dir`` into a scratch store, leaving the source unmodified.

    Exports are copy-on-write: only the tables and periods that a job changes are copied, and the rest
    is read in place. A store's rows are copied in full, without its load history.
    """
    source_snapshot = Store(spark, str(data_dir)).snapshot()
    scratch_store = create_scratch_store(spark)
    with scratch_store.transaction() as transaction:
        if source_snapshot.marks.get(FOLDED_KEYS_MARKER):
            transaction.marks[FOLDED_KEYS_MARKER] = True
        for table in STAR_TABLES:
            if source_snapshot.version:
                transaction.create(table, source_snapshot.read(table))
            else:
                transaction.link(table, _export_path(data_dir, table))
    return scratch_store
