"""Cost per student, cost outliers and the efficiency frontier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.labels import socioeconomic_band
from erario.functions.numbers import divide_to_cents, ratio
from erario.operators.groups import join_group_summary
from erario.operators.ordering import compute_exact_medians
from erario.plans.spending.annual import (
    CITY_YEAR_KEY,
    compute_annual_spend,
    compute_full_year_spend,
)
from erario.scratch import checkpoint
from erario.sources.exports import read_tables
from erario.tables import CITIES, FISCAL_FACTS, INDICATORS, PERIODS

COST_TABLES = (FISCAL_FACTS, PERIODS, INDICATORS)

_POSITIVE_COST_FILTER = "spend > 0 AND enrolment > 0"


def compute_student_costs(spend: DataFrame, indicators: DataFrame) -> DataFrame:
    """Join annual spending to that year's indicators and add ``cost`` per student where enrolment is positive."""
    enrolment = F.col("enrolment")
    measures = indicators.withColumnRenamed(
        "total_matriculas_rede_municipal", "enrolment"
    )
    costs = spend.join(
        measures.filter(F.col("id_ibge").isNotNull()), CITY_YEAR_KEY, "left"
    )
    return costs.withColumn(
        "cost", F.when(enrolment > 0, ratio(F.col("spend"), enrolment))
    )


def compute_positive_costs(
    facts: DataFrame, periods: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Compute cost per student for city-years with positive spending and enrolment."""
    return compute_student_costs(
        compute_annual_spend(facts, periods), indicators
    ).filter(_POSITIVE_COST_FILTER)


def compute_full_year_costs(
    facts: DataFrame, periods: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Like ``compute_positive_costs``, but for full years, reading only each year's closing bimester."""
    return compute_student_costs(
        compute_full_year_spend(facts, periods), indicators
    ).filter(_POSITIVE_COST_FILTER)


def _round_cost_to_cents(costs: DataFrame) -> DataFrame:
    return costs.withColumn("cost", divide_to_cents(F.col("spend"), F.col("enrolment")))


def find_cost_outliers(
    costs: DataFrame, cities: DataFrame, max_deviations: float = 5
) -> DataFrame:
    """Find full-year costs more than ``max_deviations`` from the median for their year and city size band.

    Distance is measured in median absolute deviations (``mad``), which are robust to outliers.
    """
    group_keys = ["ano", "porte_municipio"]
    costs_with_size = _round_cost_to_cents(costs).join(
        cities.filter(F.col("porte_municipio").isNotNull()), "id_ibge"
    )
    rows = checkpoint(costs_with_size.select("id_ibge", *group_keys, "cost"))
    centred = join_group_summary(
        rows,
        compute_exact_medians(rows, "median_cost", "cost", group_keys, ["id_ibge"]),
        group_keys,
    )
    centred = checkpoint(
        centred.withColumn("distance", F.abs(F.col("cost") - F.col("median_cost")))
    )
    return (
        join_group_summary(
            centred,
            compute_exact_medians(centred, "mad", "distance", group_keys, ["id_ibge"]),
            group_keys,
        )
        .filter(
            (F.col("mad") > 0) & (F.col("distance") > F.col("mad") * max_deviations)
        )
        .select(
            *rows.columns,
            F.col("median_cost").cast("double"),
            F.col("mad").cast("double"),
            F.when(F.col("cost") > F.col("median_cost"), "high")
            .otherwise("low")
            .alias("direction"),
        )
    )


def compute_efficiency_frontier(costs: DataFrame) -> DataFrame:
    """Compare each full-year cost with the lowest for an equal or better score in its year and socioeconomic band.

    Scores have one decimal place, so each band is pre-aggregated to its minimum cost per score, and the
    running minimum is computed over that small aggregate instead of over all cities.
    """
    city_costs = checkpoint(
        _round_cost_to_cents(costs)
        .select(
            *CITY_YEAR_KEY,
            socioeconomic_band(F.col("nivel_socioeconomico_inse")).alias("inse_band"),
            F.col("nota_ideb_anos_iniciais").alias("ideb"),
            "cost",
        )
        .dropna()
        .filter(F.col("cost") > 0)
    )
    score_keys = ["ano", "inse_band", "ideb"]
    score_window = Window.partitionBy("ano", "inse_band").orderBy(F.desc("ideb"))
    min_costs_by_score = (
        city_costs.groupBy(*score_keys)
        .agg(F.min("cost").alias("cost"))
        .select(
            *score_keys,
            F.min("cost").over(score_window).alias("best_cost"),
            F.min("cost")
            .over(score_window.rowsBetween(Window.unboundedPreceding, -1))
            .alias("best_above"),
        )
    )
    cost = F.col("cost")
    best_cost = F.col("best_cost")
    return join_group_summary(city_costs, min_costs_by_score, score_keys).select(
        *city_costs.columns,
        best_cost,
        ratio(best_cost, cost).alias("efficiency"),
        ((cost == best_cost) & ~cost.eqNullSafe(F.col("best_above"))).alias(
            "on_frontier"
        ),
    )


def cost_per_student(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divide each known city's yearly education spending by that year's municipal enrolment."""
    facts, periods, indicators, cities = read_tables(
        spark, data_dir, *COST_TABLES, CITIES
    )
    costs = compute_student_costs(
        compute_annual_spend(facts, periods), indicators
    ).join(cities, "id_ibge")
    return costs.select(
        *CITY_YEAR_KEY,
        "nome_municipio",
        "uf",
        "periodo_cod",
        "spend",
        "enrolment",
        "cost",
    )


def cost_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag cost-per-student outliers within each city size band as audit candidates."""
    *cost_tables, cities = read_tables(spark, data_dir, *COST_TABLES, CITIES)
    return find_cost_outliers(compute_full_year_costs(*cost_tables), cities)


def efficiency_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure efficiency against the lowest-cost socioeconomic peer with an equal or better score."""
    return compute_efficiency_frontier(
        compute_full_year_costs(*read_tables(spark, data_dir, *COST_TABLES))
    )
