"""Delete dimension rows with referential integrity: city and period deletes cascade, account deletes are restricted."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.operators.groups import union_all
from erario.plans.compliance.audit_load import AUDIT_VERDICTS
from erario.plans.load.changes import remove_rows
from erario.plans.maintenance.housekeeping import compact_table
from erario.scratch import checkpoint, staged
from erario.sources.exports import read_table, working_copy
from erario.sources.store import Snapshot, Store, Transaction
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    LEGAL_FLAGS,
    PERIODS,
    STAR_TABLES,
    TARGET_CITIES,
    Table,
    change_history_table,
    confirmations_table,
)

RETENTION_START_YEAR = 2019


def _get_dependent_tables(dimension: Table) -> list[Table]:
    return [table for table in STAR_TABLES if dimension in table.dimensions]


def _cascade_delete(
    transaction: Transaction, dimension: Table, keys: DataFrame, *dependents: Table
) -> None:
    tables = (dimension, confirmations_table(dimension), *dependents)
    run_concurrently(
        transaction.spark,
        *(partial(remove_rows, transaction, table, keys) for table in tables),
    )


def delete_cities(store: Store, cities: DataFrame) -> None:
    """Delete the stored cities whose ``id_ibge`` is in ``cities``, with all their facts, in one commit.

    The delete cascades to audit verdicts and change history. Every table that contains cities is bucketed by
    city, so only the affected buckets are read and rewritten.
    """
    with store.transaction() as transaction:
        stored_keys = transaction.locate(CITIES, cities).rows.select("id_ibge")
        # Stage the keys so that Spark knows their size and can broadcast them instead of shuffling the facts.
        with staged(stored_keys.join(cities, "id_ibge", "left_semi")) as keys_to_delete:
            _cascade_delete(
                transaction,
                CITIES,
                keys_to_delete,
                *_get_dependent_tables(CITIES),
                AUDIT_VERDICTS,
                change_history_table(FISCAL_FACTS),
            )


def delete_periods(store: Store, periods: DataFrame) -> None:
    """Delete the stored periods whose ``id_tempo`` is in ``periods``, with their fiscal facts, in one commit.

    Facts and their change history are partitioned by period, so their partitions are dropped without a rewrite.
    Yearly indicators and verdicts are unaffected.
    """
    with store.transaction() as transaction:
        keys_to_delete = transaction.read(PERIODS, ["id_tempo"]).join(
            periods, "id_tempo", "left_semi"
        )
        for table in filter(
            transaction.has,
            (*_get_dependent_tables(PERIODS), change_history_table(FISCAL_FACTS)),
        ):
            transaction.drop_partitions(
                table, transaction.partitions_among(table, keys_to_delete)
            )
        _cascade_delete(transaction, PERIODS, keys_to_delete)


def delete_accounts(store: Store, accounts: DataFrame) -> DataFrame:
    """Delete the stored accounts whose ``cod_conta`` is in ``accounts``, unless a fact references them.

    Returns each requested account with its reference counts and an ``outcome`` of ``deleted`` or ``blocked``.
    """
    with store.transaction() as transaction:
        facts = union_all(
            transaction.read(table, ["cod_conta", "id_ibge"])
            for table in _get_dependent_tables(ACCOUNTS)
        )
        reference_counts = facts.groupBy("cod_conta").agg(
            F.count("*").alias("n_facts"), F.count_distinct("id_ibge").alias("n_cities")
        )
        outcomes = checkpoint(
            transaction.read(ACCOUNTS, ["cod_conta", "nome_conta"])
            .join(accounts, "cod_conta", "left_semi")
            .join(reference_counts, "cod_conta", "left")
            .fillna(0)
            .withColumn(
                "outcome", F.when(F.col("n_facts") > 0, "blocked").otherwise("deleted")
            )
        )
        _cascade_delete(
            transaction,
            ACCOUNTS,
            outcomes.filter(F.col("outcome") == "deleted").select("cod_conta"),
        )
    return outcomes


def compare_row_counts(
    before: Snapshot, after: Snapshot, tables: Sequence[Table], key: str
) -> DataFrame:
    """Return row counts per table and ``key`` value in the ``before`` and ``after`` snapshots."""
    rows = union_all(
        snapshot.read(table).select(
            F.lit(table.name).alias("table_name"),
            key,
            F.lit(snapshot is after).alias("after"),
        )
        for snapshot in (before, after)
        for table in tables
    )
    return rows.groupBy("table_name", key).agg(
        F.count_if(~F.col("after")).alias("n_before"),
        F.count_if("after").alias("n_after"),
    )


def delete_cities_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cities that are no longer targets from a copy of the star schema, and compare row counts per city."""
    store = working_copy(spark, data_dir)
    before = store.snapshot()
    targets = read_table(spark, data_dir, TARGET_CITIES).distinct()
    delete_cities(store, before.read(CITIES).join(targets, "id_ibge", "left_anti"))
    return compare_row_counts(
        before, store.snapshot(), [CITIES, *_get_dependent_tables(CITIES)], "id_ibge"
    )


def delete_periods_cascade(
    spark: SparkSession, data_dir: str, retention_start_year: int = RETENTION_START_YEAR
) -> DataFrame:
    """Delete periods before ``retention_start_year`` from a copy of the star schema, and compare row counts per period.

    The remaining facts are then compacted, so that the copy no longer depends on the original files.
    """
    store = working_copy(spark, data_dir)
    before = store.snapshot()
    delete_periods(
        store, before.read(PERIODS).filter(F.col("ano") < retention_start_year)
    )
    for table in _get_dependent_tables(PERIODS):
        compact_table(store, table)
    return compare_row_counts(
        before, store.snapshot(), [PERIODS, *_get_dependent_tables(PERIODS)], "id_tempo"
    )


def delete_accounts_restricted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete accounts with no legal flag set from a copy of the star schema, unless a fact references them."""
    store = working_copy(spark, data_dir)
    return delete_accounts(
        store, store.read(ACCOUNTS).filter(~F.greatest(*LEGAL_FLAGS, F.lit(False)))
    )
