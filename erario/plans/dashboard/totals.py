"""Education spending per city: headline totals, category breakdowns and cross-city comparisons.

These metrics use the stored facts as is, without deduplication. By default cities are grouped by name
and summed across all periods and reloads; pass a different ``by`` for a finer grain, or see
``plans.spending`` for annual amounts. Facts are pre-aggregated before any join, so a city with a
large share of the facts does not skew the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions import budget
from erario.functions.labels import period_year
from erario.functions.numbers import TOTAL_TYPE, total
from erario.operators.groups import (
    filter_with_fallback,
    first_per_key,
    with_group_aggregates,
)
from erario.operators.lookups import find_hot_keys, look_up
from erario.operators.ordering import with_rank, with_row_number
from erario.scratch import checkpoint
from erario.sources.exports import read_tables
from erario.tables import ACCOUNTS, CITIES, FISCAL_FACTS

CITY_NAME_KEY = ("nome_municipio",)

_AMOUNT_COLUMNS = ("everything", "details", "parents", "cumulative_parents")
_DISPLAY_COLUMNS = ("nome_municipio", "details", "everything")


def with_account_names(
    df: DataFrame, accounts: DataFrame, hot_keys: Sequence[str | None] = ()
) -> DataFrame:
    """Add ``nome_conta``, defaulting to the code for accounts missing from the dimension. See ``look_up`` for ``hot_keys``."""
    joined = look_up(
        df, accounts.select("cod_conta", "nome_conta"), "cod_conta", "left", hot_keys
    )
    return joined.withColumn("nome_conta", F.coalesce("nome_conta", "cod_conta"))


def join_star(facts: DataFrame, cities: DataFrame, accounts: DataFrame) -> DataFrame:
    """Enrich facts with city columns and the account name, dropping facts whose city is unknown.

    Facts are skewed toward a few standard accounts and frequently reloaded cities, so those hot keys are joined without a shuffle.
    """
    hot_cities, hot_accounts = run_concurrently(
        facts.sparkSession,
        lambda: find_hot_keys(facts, "id_ibge"),
        lambda: find_hot_keys(facts, "cod_conta"),
    )
    denormalized = with_account_names(
        look_up(facts, cities, "id_ibge", "inner", hot_cities), accounts, hot_accounts
    )
    return denormalized.select(*FISCAL_FACTS.columns, *CITIES.columns[1:], "nome_conta")


def build_headline_aggregates(account: Column) -> dict[str, Column]:
    """Build the candidate aggregates for a headline total. Each is null if no facts match its filter.

    ``details`` sums the cumulative facts of non-parent accounts.
    """
    stage = F.col("estagio_orcamentario")
    amount = F.col("valor")
    return {
        "details": total(amount, budget.is_cumulative_detail(stage, account)),
        "cumulative_parents": total(
            amount, budget.is_parent(account) & budget.is_cumulative(stage)
        ),
        "parents": total(amount, budget.is_parent(account)),
    }


def select_headline_total(
    details: Column, cumulative_parents: Column, parents: Column
) -> tuple[Column, Column]:
    """Return ``(basis, total)``, where ``basis`` identifies the aggregate used as the headline total.

    Cumulative details take precedence, even if they sum to zero. If there are none, fall back to the
    cumulative parent accounts. If that sum is null or zero, use half the sum of all parent facts,
    assuming each amount was reported at two budget stages.
    """
    candidates = {
        "detail": details,
        "parent_cumulative": F.nullifzero(cumulative_parents),
        "parent_half": parents * Decimal("0.5"),
        "none": F.lit(0),
    }
    basis = F.coalesce(
        *(F.when(amount.isNotNull(), name) for name, amount in candidates.items())
    )
    return basis, F.coalesce(*candidates.values()).cast("decimal(31,3)")


def aggregate_city_sums(facts: DataFrame, cities: DataFrame, *grain: str) -> DataFrame:
    """Aggregate the base sums for all dashboard metrics per city and ``grain``, then inner join the city dimension."""
    sums = facts.groupBy("id_ibge", *grain).agg(
        F.count("*").alias("n_facts"),
        F.min("id_fato").alias("first_id_fato"),
        F.min_by("id_tempo", "id_fato").alias("first_id_tempo"),
        total(F.col("valor")).alias("everything"),
        *(
            amount.alias(name)
            for name, amount in build_headline_aggregates(F.col("cod_conta")).items()
        ),
    )
    return sums.join(cities, "id_ibge")


def _roll_up_sums(sums: DataFrame, by: Sequence[str]) -> DataFrame:
    return sums.groupBy(*by).agg(
        F.sum("n_facts").alias("n_facts"),
        *(total(F.col(c)).alias(c) for c in _AMOUNT_COLUMNS),
    )


def _filter_details_with_fallback(sums: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Keep rows with details, or all rows of a ``scope`` group that has none, and add the ``amount`` to display.

    ``sums`` is scanned twice, so it should be checkpointed.
    """
    filtered = filter_with_fallback(sums, F.col("details").isNotNull(), scope)
    return filtered.withColumn("amount", F.coalesce("details", "everything"))


def compute_headline_totals(
    sums: DataFrame, by: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Compute ``n_facts``, the headline ``total_mde`` and its ``basis`` for each group."""
    basis, amount = select_headline_total(
        F.col("details"), F.col("cumulative_parents"), F.col("parents")
    )
    return _roll_up_sums(sums, by).select(
        *by, "n_facts", basis.alias("basis"), amount.alias("total_mde")
    )


def compute_category_totals(
    sums: DataFrame, accounts: DataFrame, by: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Roll up sums per ``cod_conta`` to a ``total`` per group and account name. Null account codes are excluded."""
    account_sums = with_account_names(
        _filter_details_with_fallback(sums, by), accounts
    ).filter(F.col("nome_conta").isNotNull())
    return account_sums.groupBy(*by, "nome_conta").agg(
        total(F.col("amount")).alias("total")
    )


def compute_comparison_totals(
    sums: DataFrame, by: Sequence[str] = CITY_NAME_KEY, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute each group's comparison ``total``. Groups without details are excluded if others in their ``scope`` have any."""
    filtered = _filter_details_with_fallback(sums, scope)
    return filtered.groupBy(*scope, *by, "fallback").agg(
        total(F.col("amount")).alias("total")
    )


def build_city_profiles(
    sums: DataFrame, by: Sequence[str] = CITY_NAME_KEY
) -> DataFrame:
    """Return the population, size band and year associated with each group's first fact."""
    first_rows = first_per_key(sums, by, ["first_id_fato"])
    year = period_year(F.col("first_id_tempo"))
    return first_rows.select(
        *by, "first_id_fato", "populacao", "porte_municipio", year.alias("ano")
    )


def find_duplicate_city_names(sums: DataFrame) -> DataFrame:
    """Return cities that share a name, each with its own total and the combined total for that name."""
    own_total = F.zeroifnull("details").cast(TOTAL_TYPE).alias("own_total")
    city_totals = checkpoint(sums.select("id_ibge", "nome_municipio", "uf", own_total))
    name_total = total(F.col("own_total")).alias("name_total")
    return (
        with_group_aggregates(
            city_totals, CITY_NAME_KEY, F.count("*").alias("n_cities"), name_total
        )
        .filter(F.col("n_cities") > 1)
        .select(
            "id_ibge", "nome_municipio", "uf", "n_cities", "own_total", "name_total"
        )
    )


def _read_city_sums(spark: SparkSession, data_dir: str, *grain: str) -> DataFrame:
    return aggregate_city_sums(
        *read_tables(spark, data_dir, FISCAL_FACTS, CITIES), *grain
    )


def star_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a denormalized view for ad-hoc analysis: every fact of a known city, with city columns and account name."""
    return join_star(*read_tables(spark, data_dir, FISCAL_FACTS, CITIES, ACCOUNTS))


def city_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the city names that have facts, in order of first appearance, with population, size band and year."""
    profiles = with_row_number(
        build_city_profiles(_read_city_sums(spark, data_dir)),
        "list_order",
        ["first_id_fato"],
    )
    return profiles.select(
        "nome_municipio",
        "list_order",
        "first_id_fato",
        "populacao",
        "porte_municipio",
        "ano",
    )


def education_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute headline education spending per city name, falling back to parent accounts if details are missing."""
    return compute_headline_totals(_read_city_sums(spark, data_dir)).drop("n_facts")


def education_total_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the headline total per city ID and period, so same-name cities and successive reports are not merged."""
    sums = _read_city_sums(spark, data_dir, "id_tempo").filter(
        F.col("id_tempo").isNotNull()
    )
    return compute_headline_totals(
        sums, ["id_ibge", "id_tempo", "nome_municipio", "uf"]
    )


def spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each city name's education spending by account name, listed alphabetically."""
    facts, cities, accounts = read_tables(
        spark, data_dir, FISCAL_FACTS, CITIES, ACCOUNTS
    )
    sums = checkpoint(
        aggregate_city_sums(facts, cities, "cod_conta").select(
            *_DISPLAY_COLUMNS, "cod_conta"
        )
    )
    return with_row_number(
        compute_category_totals(sums, accounts),
        "list_order",
        ["nome_conta"],
        CITY_NAME_KEY,
    )


def spend_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare liquidated education spending across city names, listed alphabetically."""
    totals = compute_comparison_totals(
        checkpoint(_read_city_sums(spark, data_dir).select(*_DISPLAY_COLUMNS))
    )
    return with_row_number(totals.drop("fallback"), "list_order", CITY_NAME_KEY)


def city_comparison_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the cities by liquidated education spending within each reporting period."""
    sums = _read_city_sums(spark, data_dir, "id_tempo").filter(
        F.col("id_tempo").isNotNull()
    )
    sums = checkpoint(sums.select(*_DISPLAY_COLUMNS, "id_ibge", "id_tempo"))
    totals = compute_comparison_totals(
        sums, by=["id_ibge", "nome_municipio"], scope=["id_tempo"]
    )
    return with_rank(
        totals, "total_rank", "total", by=["id_tempo"], identity=["id_ibge"]
    )


def namesake_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cities that are merged in reports grouped by name, with each city's individual total."""
    return find_duplicate_city_names(_read_city_sums(spark, data_dir))
