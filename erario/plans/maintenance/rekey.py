"""Migrate a store from account keys that drop accented letters to accent-folded keys.

By default, "Educação" gets the key ``educao``, so the dashboard doesn't recognise it as the parent account
``educacao`` and double counts it with its children. Rekeying fixes this for all existing data.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.numbers import TOTAL_TYPE, total
from erario.functions.text import slug, strip
from erario.operators.groups import union_all, join_group_summary
from erario.plans.load.changes import read_with_versions, remove_rows
from erario.scratch import staging
from erario.sources.exports import working_copy
from erario.sources.store import Snapshot, Store, Transaction
from erario.tables import (
    ACCOUNTS,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    FOLDED_KEYS_MARKER,
    LEGAL_FLAGS,
    Field,
    Table,
    confirmations_table,
)

FACT_TABLES = (FISCAL_FACTS, COMPLEMENTARY_FACTS)

# Each account's key before and after the commit that created ``store_version``.
KEY_CHANGES = Table(
    "account_key_changes",
    (
        Field("store_version", "bigint"),
        Field("old_key", "string"),
        Field("new_key", "string"),
    ),
)


def add_accent_folded_keys(accounts: DataFrame) -> DataFrame:
    """Add an accent-folded ``new_key``, keeping the current key if it was set manually or the new one is too long."""
    account_name = strip(F.col("nome_conta"))
    old_key = F.col("cod_conta")
    folded_key = slug(account_name, fold_accents=True)
    can_rekey = (old_key == slug(account_name)) & (
        F.length(folded_key) <= ACCOUNTS.field("cod_conta").max_length
    )
    return accounts.withColumn(
        "new_key", F.when(can_rekey, folded_key).otherwise(old_key)
    )


def merge_accounts_by_new_key(keyed_accounts: DataFrame) -> DataFrame:
    """Merge accounts that share a new key, taking the name from the smallest old key and OR-ing each flag."""
    return keyed_accounts.groupBy(F.col("new_key").alias("cod_conta")).agg(
        F.min_by("nome_conta", keyed_accounts["cod_conta"]).alias("nome_conta"),
        *(F.bool_or(flag).alias(flag) for flag in LEGAL_FLAGS),
        F.max("load_seq").alias("load_seq"),
    )


def _repoint(transaction: Transaction, table: Table, moves: DataFrame) -> None:
    facts = join_group_summary(
        transaction.read(table, table.traced_columns), moves, ["cod_conta"]
    )
    transaction.overwrite(
        table, facts.withColumn("cod_conta", F.coalesce("new_key", "cod_conta"))
    )


def migrate_to_folded_account_keys(store: Store) -> DataFrame:
    """Rekey a store's accounts and facts in one commit, and enable folded keys for all subsequent loads.

    Only ``cod_conta`` is updated in the facts; ids and null or unknown codes are preserved. If no key changes,
    as on a rerun, no rows are written. Returns the ``old_key`` and ``new_key`` pairs written by this run.
    """
    with store.transaction() as transaction, staging(store.spark) as stage:
        version, transaction.marks[FOLDED_KEYS_MARKER] = transaction.version + 1, True
        keyed_accounts = stage(
            add_accent_folded_keys(read_with_versions(transaction, ACCOUNTS))
        )
        key_mapping = stage(
            keyed_accounts.filter(F.col("cod_conta") != F.col("new_key")).select(
                "cod_conta", "new_key"
            )
        )
        if not key_mapping.isEmpty():
            key_changes = keyed_accounts.withColumns(
                {"store_version": F.lit(version), "old_key": F.col("cod_conta")}
            )
            run_concurrently(
                store.spark,
                partial(transaction.append, KEY_CHANGES, key_changes),
                partial(
                    transaction.overwrite,
                    ACCOUNTS,
                    merge_accounts_by_new_key(keyed_accounts),
                ),
                partial(
                    remove_rows,
                    transaction,
                    confirmations_table(ACCOUNTS),
                    key_mapping.select("cod_conta"),
                ),
                *(
                    partial(_repoint, transaction, table, key_mapping)
                    for table in FACT_TABLES
                ),
            )
    return (
        store.read(KEY_CHANGES)
        .filter(F.col("store_version") == version)
        .drop("store_version")
    )


def summarize_account_usage(snapshot: Snapshot, key_changes: DataFrame) -> DataFrame:
    """Return each account with the number of accounts merged into it, its fact count and its total amount."""
    merge_counts = key_changes.groupBy(F.col("new_key").alias("cod_conta")).agg(
        F.count("*").alias("n_merged")
    )
    facts = union_all(
        snapshot.read(table, ["cod_conta", "valor"]) for table in FACT_TABLES
    )
    usage = facts.groupBy("cod_conta").agg(
        F.count("*").alias("n_facts"), total(F.col("valor")).alias("total")
    )
    accounts = (
        snapshot.read(ACCOUNTS)
        .join(merge_counts, "cod_conta", "left")
        .join(usage, "cod_conta", "left")
    )
    return accounts.fillna({"n_merged": 1, "n_facts": 0}).withColumn(
        "total", F.zeroifnull("total").cast(TOTAL_TYPE)
    )


def rekey_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a copy of the star schema to accent-folded account keys and summarize the resulting accounts' usage."""
    store = working_copy(spark, data_dir)
    key_changes = migrate_to_folded_account_keys(store)
    return summarize_account_usage(store.snapshot(), key_changes)
