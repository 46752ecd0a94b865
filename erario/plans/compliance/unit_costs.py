"""Unit costs: flagged spending per inhabitant, family, employee or teacher."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import divide_to_cents, ratio
from erario.functions.text import mentions
from erario.operators.groups import with_membership_flag
from erario.plans.compliance.minimums import AUDITED_TABLES, aggregate_year_end_amounts
from erario.plans.outcomes.schools import municipal_schools
from erario.plans.spending.annual import CITY_YEAR_KEY, get_closing_periods
from erario.sources.exports import read_tables
from erario.tables import CITIES, INDICATORS, SCHOOL_CENSUS


def _per_capita(amount_col: str, headcount_col: str) -> Column:
    return F.when(
        F.col(headcount_col) > 0,
        divide_to_cents(F.col(amount_col), F.col(headcount_col)),
    )


def get_years_with_expenses(complementary: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the distinct city-year keys whose closing report includes non-education expenses."""
    stage = F.col("estagio_orcamentario")
    expenses = complementary.filter(
        mentions(stage, budget.LIQUIDATED) & budget.is_cumulative(stage)
    )
    return (
        expenses.join(get_closing_periods(periods), "id_tempo")
        .select(*CITY_YEAR_KEY)
        .distinct()
    )


def compute_service_costs(
    year_end_amounts: DataFrame,
    reported_years: DataFrame,
    cities: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Compute per-capita year-end spending for each city in the city dimension.

    A metric is null if its headcount is missing or not positive. It is also null if the city and year are
    not in ``reported_years``, because expenses that were never loaded are unknown rather than zero.
    """

    def per_capita_if_reported(amount_col: str, headcount_col: str) -> Column:
        return F.when(F.col("is_reported"), _per_capita(amount_col, headcount_col))

    return (
        with_membership_flag(year_end_amounts, "is_reported", reported_years)
        .join(indicators, CITY_YEAR_KEY, "left")
        .join(cities, "id_ibge")
        .select(
            *CITY_YEAR_KEY,
            per_capita_if_reported("health", "populacao").alias(
                "health_per_inhabitant"
            ),
            "cobertura_atencao_basica",
            per_capita_if_reported("assistance", "familias_cadastro_unico").alias(
                "assistance_per_family"
            ),
            per_capita_if_reported("payroll", "total_servidores_ativos").alias(
                "payroll_per_employee"
            ),
        )
    )


def compute_teacher_costs(year_end_amounts: DataFrame, census: DataFrame) -> DataFrame:
    """Compute the municipal teacher count, pupil-teacher ratio and teacher pay per city and year.

    Pay is a city-level total, so it is divided by the full teacher count; it is null if none was reported.
    Only schools that report both enrolment and teacher counts contribute to ``pupils_per_teacher``.
    """
    has_enrolment = F.col("matriculas") >= 0
    enrolment, teachers_with_enrolment = (
        F.sum(F.when(has_enrolment, F.col(name))) for name in ("matriculas", "docentes")
    )
    staffing = (
        municipal_schools(census.filter(F.col("docentes") > 0))
        .groupBy(*CITY_YEAR_KEY)
        .agg(
            F.sum("docentes").alias("n_teachers"),
            ratio(enrolment, teachers_with_enrolment).alias("pupils_per_teacher"),
        )
    )
    pay = year_end_amounts.filter(F.col("teacher_pay") != 0).select(
        *CITY_YEAR_KEY, "teacher_pay"
    )
    return staffing.join(pay, CITY_YEAR_KEY, "left").withColumn(
        "pay_per_teacher", _per_capita("teacher_pay", "n_teachers")
    )


def service_unit_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual health spending per inhabitant, assistance per welfare family and payroll per employee."""
    fiscal, complementary, periods, accounts, cities, indicators = read_tables(
        spark, data_dir, *AUDITED_TABLES, CITIES, INDICATORS
    )
    year_end_amounts = aggregate_year_end_amounts(
        fiscal, complementary, periods, accounts
    )
    return compute_service_costs(
        year_end_amounts,
        get_years_with_expenses(complementary, periods),
        cities,
        indicators,
    )


def teacher_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute supporting metrics for the teacher pay audit: pupils per teacher and annual pay per teacher."""
    *audited_dfs, census = read_tables(spark, data_dir, *AUDITED_TABLES, SCHOOL_CENSUS)
    return compute_teacher_costs(aggregate_year_end_amounts(*audited_dfs), census)
