"""Migrate exported database tables into a store."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.numbers import total
from erario.operators.groups import union_all
from erario.sources.exports import create_scratch_store, read_tables
from erario.sources.store import Store
from erario.tables import COMPLEMENTARY_FACTS, FISCAL_FACTS, STAR_TABLES, Table


class RowCountMismatchError(Exception):
    """Raised when a written table's row count doesn't match its source."""


def _count_rows_by_table(tables: Mapping[Table, DataFrame]) -> dict[str, int]:
    tagged_rows = union_all(
        df.select(F.lit(table.name).alias("name")) for table, df in tables.items()
    )
    return dict(tagged_rows.groupBy("name").count().collect())


def import_tables(store: Store, sources: Mapping[Table, DataFrame]) -> None:
    """Write tables to a store unchanged, and commit only if the row counts match the sources."""
    with store.transaction() as transaction:
        run_concurrently(
            store.spark,
            *(partial(transaction.create, table, df) for table, df in sources.items()),
        )
        expected = _count_rows_by_table(sources)
        written = _count_rows_by_table(
            {table: transaction.read(table) for table in sources}
        )
        if written != expected:
            raise RowCountMismatchError(f"wrote {written} rows instead of {expected}")


def import_star_export(store: Store, data_dir: str) -> None:
    """Import all six tables of an exported star schema into a store."""
    import_tables(
        store, dict(zip(STAR_TABLES, read_tables(store.spark, data_dir, *STAR_TABLES)))
    )


def compute_control_totals(facts: DataFrame) -> DataFrame:
    """Compute per-period control totals for reconciling two copies of a fact table."""
    return facts.groupBy("id_tempo").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("id_ibge").alias("n_cities"),
        F.count_distinct("cod_conta").alias("n_accounts"),
        F.min("id_fato").alias("min_id"),
        F.max("id_fato").alias("max_id"),
        total(F.col("valor")).alias("total"),
    )


def migrate_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the exported star schema into a new store partitioned by period, and return its control totals."""
    store = create_scratch_store(spark)
    import_star_export(store, data_dir)
    return union_all(
        compute_control_totals(store.read(table)).select(
            F.lit(table.name).alias("table_name"), "*"
        )
        for table in (FISCAL_FACTS, COMPLEMENTARY_FACTS)
    )
