"""Forecast annual education spending from the mid-year report."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import ratio, total
from erario.plans.spending.annual import CITY_YEAR_KEY, get_spending_facts
from erario.scratch import checkpoint
from erario.sources.exports import read_tables
from erario.tables import FISCAL_FACTS, PERIODS

MID_YEAR_BIMESTER = 3

# A pace more than this many interquartile ranges from the median is an outlier, suggesting an incomplete report.
_OUTLIER_RANGE_MULTIPLIER = 1.5
# Shrinkage weight of the national pace, in equivalent years of a city's own history.
_NATIONAL_WEIGHT = 0.5


def get_mid_year_and_actual_spend(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return city-years with positive ``mid_year`` spending, and their year-end ``actual`` (null unless positive)."""

    def sum_spend_if_positive(bimester: int) -> Column:
        amount = total(F.col("valor"), F.col("periodo_cod") == bimester)
        return F.when(amount > 0, amount)

    selected_periods = periods.filter(
        F.col("periodo_cod").isin(MID_YEAR_BIMESTER, budget.LAST_BIMESTER)
    )
    per_city_year = get_spending_facts(facts, selected_periods).groupBy(*CITY_YEAR_KEY)
    amounts = per_city_year.agg(
        sum_spend_if_positive(MID_YEAR_BIMESTER).alias("mid_year"),
        sum_spend_if_positive(budget.LAST_BIMESTER).alias("actual"),
    )
    return amounts.filter(F.col("mid_year").isNotNull())


def compute_year_end_forecast(
    facts: DataFrame, periods: DataFrame, year: int | None = None
) -> DataFrame:
    """Forecast spending in ``year`` (default: the latest completed year) for every city with a mid-year report.

    A year's ``pace`` is the log ratio of year-end to mid-year spending. Cities spend more in the second
    half, to varying degrees, so the forecast takes the national median pace of earlier years and adds
    a city effect: the city's mean residual, shrunk toward zero when its history is short.
    If there is no history at all, the mid-year amount is doubled.
    """
    city_years = checkpoint(get_mid_year_and_actual_spend(facts, periods))
    completed_years = city_years.filter(F.col("actual").isNotNull())
    if year is None:
        year = completed_years.agg(F.max("ano")).first()[0]
    history = completed_years.filter(F.col("ano") < year).withColumn(
        "pace", F.log(ratio(F.col("actual"), F.col("mid_year")))
    )
    (quartiles,) = history.agg(
        F.percentile_approx("pace", [0.25, 0.5, 0.75], accuracy=1000)
    ).first()
    q1, median, q3 = quartiles or [math.log(2)] * 3

    residual = F.col("pace") - median
    city_effects = (
        history.filter(F.abs(residual) <= _OUTLIER_RANGE_MULTIPLIER * (q3 - q1))
        .groupBy("id_ibge")
        .agg((F.sum(residual) / (F.count("*") + _NATIONAL_WEIGHT)).alias("habit"))
    )
    forecast = F.col("mid_year") * F.exp(median + F.zeroifnull("habit"))
    forecast_inputs = city_years.filter(F.col("ano") == year).join(
        city_effects, "id_ibge", "left"
    )
    return forecast_inputs.select(
        *CITY_YEAR_KEY, "mid_year", "actual", forecast.alias("forecast")
    )


def forecast_year_end_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the latest completed year from its mid-year reports, with actual spending for comparison."""
    return compute_year_end_forecast(
        *read_tables(spark, data_dir, FISCAL_FACTS, PERIODS)
    )
