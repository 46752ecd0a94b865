"""Upsert the city, account and period dimensions.

The store tracks the ``load_seq`` that last wrote or confirmed each row, and an older response never overwrites
a newer one. The result is therefore the same whether responses are loaded together, individually or out of order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.labels import period_label, size_band
from erario.functions.numbers import is_number, to_integer
from erario.operators.constraints import ValidationResult, conform_to_schema, validate
from erario.operators.groups import first_per_key, with_membership_flag
from erario.operators.responses import explode_items, extract_selected_cells
from erario.plans.load.changes import upsert_dimension, write_rows
from erario.scratch import checkpoint
from erario.sources.exports import read_table, read_tables, working_copy
from erario.sources.store import Transaction
from erario.tables import (
    ACCOUNTS,
    CITIES,
    PERIODS,
    REGISTRY_ITEM_FIELDS,
    REGISTRY_RESPONSES,
    REJECTS,
    REPORT_RESPONSES,
    TARGET_CITIES,
    Table,
)

MUNICIPAL_SPHERE = "M"


def validate_registry_cities(
    registry: DataFrame, targets: DataFrame | None = None
) -> ValidationResult:
    """Convert municipal registry entries to city rows and validate them against the dimension's constraints.

    Entries without a numeric id are dropped. A missing or non-numeric population defaults to 0.
    If ``targets`` is omitted, all cities are included.
    """
    population = F.col("populacao")
    cities = (
        explode_items(registry, REGISTRY_ITEM_FIELDS)
        .filter(F.col("esfera") == MUNICIPAL_SPHERE)
        .withColumns(
            {
                "id_ibge": to_integer(F.col("cod_ibge"), "bigint"),
                "nome_municipio": F.col("ente"),
                "populacao": F.when(
                    is_number(population), to_integer(population, "int")
                ).otherwise(0),
            }
        )
        .filter(F.col("id_ibge").isNotNull())
        .withColumn("porte_municipio", size_band(F.col("populacao")))
        .select("load_seq", "item_pos", *CITIES.columns)
    )
    if targets is not None:
        cities = (
            with_membership_flag(cities, "wanted", targets.select("id_ibge").distinct())
            .filter("wanted")
            .drop("wanted")
        )
    return validate(cities, CITIES, null_on_overflow=["populacao"])


def get_latest_cities(validated: ValidationResult) -> DataFrame:
    """Return the latest valid entry for each city, breaking ties by the last position on the page."""
    return first_per_key(
        validated.accepted(), ["id_ibge"], [F.desc("load_seq"), F.desc("item_pos")]
    ).drop("item_pos")


def upsert_cities(
    transaction: Transaction, registry: DataFrame, targets: DataFrame | None = None
) -> None:
    """Upsert the registry's cities and append invalid entries to the rejects table."""
    validated = validate_registry_cities(registry, targets)
    run_concurrently(
        transaction.spark,
        lambda: upsert_dimension(transaction, CITIES, get_latest_cities(validated)),
        lambda: transaction.append(REJECTS, validated.rejects()),
    )


def extract_accounts(cells: DataFrame) -> DataFrame:
    """Return one name per account key, using its first label in the latest response that contains the account."""
    names = cells.select("cod_conta", "nome_conta", "load_seq", "item_pos")
    return first_per_key(names, ["cod_conta"], [F.desc("load_seq"), "item_pos"])


def upsert_accounts(transaction: Transaction, cells: DataFrame) -> None:
    """Upsert the accounts in the selected cells, preserving the legal flags of existing accounts."""
    accounts = validate(checkpoint(extract_accounts(cells)), ACCOUNTS)
    run_concurrently(
        transaction.spark,
        lambda: upsert_dimension(transaction, ACCOUNTS, accounts.accepted()),
        lambda: transaction.append(REJECTS, accounts.rejects()),
    )


def extract_periods(cells: DataFrame) -> DataFrame:
    """Return one row per period in the selected cells."""
    periods = cells.groupBy("id_tempo").agg(
        F.max_by("ano", "load_seq").alias("ano"),
        F.max_by("periodo", "load_seq").alias("periodo_cod"),
        F.max("load_seq").alias("load_seq"),
    )
    return periods.withColumn("periodo_rotulo", period_label(F.col("periodo_cod")))


def upsert_periods(transaction: Transaction, cells: DataFrame) -> None:
    """Upsert the periods in the selected cells."""
    upsert_dimension(transaction, PERIODS, extract_periods(cells))


def upsert_accounts_and_periods(transaction: Transaction, cells: DataFrame) -> None:
    """Upsert accounts and periods so that every fact derived from ``cells`` has matching dimension rows."""
    run_concurrently(
        transaction.spark,
        lambda: upsert_accounts(transaction, cells),
        lambda: upsert_periods(transaction, cells),
    )


def insert_accounts_and_periods(transaction: Transaction, cells: DataFrame) -> None:
    """Insert missing accounts and periods from valid cells, leaving existing dimension rows unchanged."""

    def insert_missing(table: Table, rows: DataFrame) -> None:
        missing = checkpoint(
            rows.join(
                transaction.locate(table, rows).rows, list(table.key), "left_anti"
            )
        )
        write_rows(
            transaction, table, conform_to_schema(missing, table), missing.count()
        )

    run_concurrently(
        transaction.spark,
        lambda: insert_missing(ACCOUNTS, extract_accounts(cells)),
        lambda: insert_missing(PERIODS, extract_periods(cells)),
    )


def detect_city_changes(registry: DataFrame, cities: DataFrame) -> DataFrame:
    """Compare the registry with the city dimension and return each changed city with its highest-priority change."""
    attribute_columns = CITIES.columns[1:]
    existing = cities.select("id_ibge", F.struct(*attribute_columns).alias("old"))
    incoming = get_latest_cities(validate_registry_cities(registry)).select(
        "id_ibge", F.struct(*attribute_columns).alias("new")
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "new")
        .when(new.isNull(), "unlisted")
        .when(~old["nome_municipio"].eqNullSafe(new["nome_municipio"]), "renamed")
        .when(~old["porte_municipio"].eqNullSafe(new["porte_municipio"]), "band")
        .otherwise("updated")
    )
    output_columns = {
        "name": "nome_municipio",
        "population": "populacao",
        "band": "porte_municipio",
    }
    return (
        existing.join(incoming, "id_ibge", "full_outer")
        .filter(~old.eqNullSafe(new))
        .select(
            "id_ibge",
            change_type.alias("change"),
            *(
                F.col(side)[column].alias(f"{side}_{name}")
                for name, column in output_columns.items()
                for side in ("old", "new")
            ),
        )
    )


def load_municipalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the registry's target cities into a copy of the city dimension, and return that table."""
    store = working_copy(spark, data_dir)
    with store.transaction() as transaction:
        upsert_cities(
            transaction,
            *read_tables(spark, data_dir, REGISTRY_RESPONSES, TARGET_CITIES),
        )
    return store.read(CITIES)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the reports' education accounts into a copy of the account dimension, and return that table."""
    store = working_copy(spark, data_dir)
    with store.transaction() as transaction:
        upsert_accounts(
            transaction,
            extract_selected_cells(read_table(spark, data_dir, REPORT_RESPONSES)),
        )
    return store.read(ACCOUNTS)


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the periods with education expenses into a copy of the time dimension, and return that table."""
    store = working_copy(spark, data_dir)
    with store.transaction() as transaction:
        upsert_periods(
            transaction,
            extract_selected_cells(read_table(spark, data_dir, REPORT_RESPONSES)),
        )
    return store.read(PERIODS)


def registry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a registry load: list cities that are new, unlisted, renamed, in a different size band or updated."""
    return detect_city_changes(
        *read_tables(spark, data_dir, REGISTRY_RESPONSES, CITIES)
    )
