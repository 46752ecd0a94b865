"""Per capita education spending benchmarks for comparing cities of different sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import divide_to_cents, ratio, total
from erario.operators.ordering import with_rank
from erario.plans.spending.annual import (
    CITY_YEAR_KEY,
    compute_annual_spend,
    compute_full_year_spend,
)
from erario.sources.exports import read_tables
from erario.tables import CITIES, FISCAL_FACTS, PERIODS

_RANK_PARTITION_COLUMNS = {
    "national_rank": None,
    "band_rank": "porte_municipio",
    "state_rank": "uf",
}
_ROLLUP_LEVELS = ["state_band", "state", "band", "nation"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# Bounds the rank error of an approximate quantile to 0.1% of the group size.
_QUANTILE_ACCURACY = 1000


def rank_per_capita_spend(spend: DataFrame, cities: DataFrame) -> DataFrame:
    """Rank full-year per capita spending nationally, by size band and by state.

    Each city-year is exploded into one row per ranking scope, so a single sort computes all three ranks.
    """
    city_years = (
        spend.join(
            cities.filter(
                (F.col("populacao") > 0) & F.col("porte_municipio").isNotNull()
            ),
            "id_ibge",
        )
        .withColumn("per_capita", divide_to_cents(F.col("spend"), F.col("populacao")))
        .select(*CITY_YEAR_KEY, "uf", "porte_municipio", "spend", "per_capita")
    )
    ranking_scopes = F.array(
        *(
            F.struct(
                F.lit(name).alias("ranking"),
                (F.col(scope) if scope else F.lit("")).alias("scope"),
            )
            for name, scope in _RANK_PARTITION_COLUMNS.items()
        )
    )
    exploded = city_years.select("*", F.inline(ranking_scopes))
    ranked = with_rank(
        exploded,
        "rank",
        "per_capita",
        by=["ano", "ranking", "scope"],
        identity=["id_ibge"],
    )
    return ranked.groupBy(*city_years.columns).agg(
        *(
            F.max(F.when(F.col("ranking") == name, F.col("rank"))).alias(name)
            for name in _RANK_PARTITION_COLUMNS
        )
    )


def compute_regional_totals(spend: DataFrame, cities: DataFrame) -> DataFrame:
    """Aggregate annual spending by state and size band, with subtotals. Rolled-up columns are set to ``ALL``."""
    has_population = F.col("populacao") > 0
    return (
        spend.join(cities.fillna({"porte_municipio": "unknown"}), "id_ibge")
        .groupingSets(
            [
                ("ano", "uf", "porte_municipio"),
                ("ano", "uf"),
                ("ano", "porte_municipio"),
                ("ano",),
            ],
            "ano",
            "uf",
            "porte_municipio",
        )
        .agg(
            F.get(F.lit(_ROLLUP_LEVELS), F.grouping_id().cast("int")).alias("level"),
            F.count("*").alias("n_cities"),
            total(F.col("spend")).alias("spend"),
            ratio(
                total(F.col("spend"), has_population),
                F.sum(F.when(has_population, F.col("populacao"))),
            ).alias("per_capita"),
        )
        .fillna("ALL", ["uf", "porte_municipio"])
        .select(
            "ano", "level", "uf", "porte_municipio", "n_cities", "spend", "per_capita"
        )
    )


def estimate_amount_quantiles(
    facts: DataFrame, cities: DataFrame, min_values: int = 5
) -> DataFrame:
    """Compute approximate quantiles of the cumulative amount per capita, by period and account."""
    keyed_facts = facts.dropna(subset=["id_tempo", "cod_conta"])
    cumulative_facts = keyed_facts.filter(
        budget.is_cumulative(F.col("estagio_orcamentario"))
    )
    per_capita = ratio(F.col("valor"), F.col("populacao"))
    return (
        cumulative_facts.select(*FISCAL_FACTS.columns)
        .drop("id_fato")
        .distinct()
        .join(cities.filter(F.col("populacao") > 0), "id_ibge")
        .groupBy("id_tempo", "cod_conta")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(
                per_capita, list(_QUANTILES.values()), _QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .filter(F.col("n_values") >= min_values)
        .withColumns(
            {name: F.get("quantiles", index) for index, name in enumerate(_QUANTILES)}
        )
        .drop("quantiles")
    )


def per_capita_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by annual education spending per capita: nationally, by size band and by state."""
    facts, periods, cities = read_tables(spark, data_dir, FISCAL_FACTS, PERIODS, CITIES)
    return rank_per_capita_spend(compute_full_year_spend(facts, periods), cities)


def spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate annual education spending by state and size band, with state, band and national subtotals."""
    facts, periods, cities = read_tables(spark, data_dir, FISCAL_FACTS, PERIODS, CITIES)
    return compute_regional_totals(compute_annual_spend(facts, periods), cities)


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of the per capita amount for each account and period."""
    return estimate_amount_quantiles(
        *read_tables(spark, data_dir, FISCAL_FACTS, CITIES)
    )
