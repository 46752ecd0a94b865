"""Audits of each city's compliance with the legal minimum shares of revenue it must spend.

The audits union education facts with revenue and other expenses, select each city's latest bimester of
the year, and aggregate by the accounts' legal flags. Unflagged or unknown accounts do not contribute.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import TOTAL_TYPE, ratio, total, sum_or_zero
from erario.functions.text import mentions
from erario.plans.spending.annual import (
    CITY_YEAR_KEY,
    get_bimester_facts,
    get_closing_periods,
    aggregate_latest_bimester,
)
from erario.sources.exports import read_tables
from erario.tables import (
    ACCOUNTS,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    LEGAL_FLAGS,
    PERIODS,
)

AUDITED_TABLES = (FISCAL_FACTS, COMPLEMENTARY_FACTS, PERIODS, ACCOUNTS)


@dataclass(frozen=True)
class MinimumSpendRule:
    """A rule requiring the ``spent`` column to be at least ``share`` of the ``base`` column."""

    spent: str
    base: str
    share: Decimal

    def _gap(self) -> Column:
        """Return the unrounded required amount minus spend. Null without a positive base, as the rule cannot be evaluated."""
        return F.when(
            F.col(self.base) > 0, F.col(self.base) * self.share - F.col(self.spent)
        )

    def is_met(self) -> Column:
        """Return whether spending meets the minimum."""
        return self._gap() <= 0

    def shortfall(self) -> Column:
        """Return the shortfall rounded to cents, or zero if the minimum is met."""
        return F.when(self.is_met(), 0).otherwise(self._gap()).cast(TOTAL_TYPE)


EDUCATION_RULE = MinimumSpendRule("education", "tax_base", Decimal("0.25"))
TEACHER_PAY_RULE = MinimumSpendRule("teacher_pay", "fund_revenue", Decimal("0.70"))
HEALTH_RULE = MinimumSpendRule("health", "tax_base", Decimal("0.15"))

# The three minimum spend rules, keyed by the output column name of their compliance flag.
VERDICT_RULES = {
    "education_ok": EDUCATION_RULE,
    "fundeb_ok": TEACHER_PAY_RULE,
    "health_ok": HEALTH_RULE,
}


def _join_account_flags(
    fiscal: DataFrame, complementary: DataFrame, periods: DataFrame, accounts: DataFrame
) -> DataFrame:
    cumulative = fiscal.unionByName(complementary).filter(
        budget.is_cumulative(F.col("estagio_orcamentario"))
    )
    return get_bimester_facts(cumulative, periods).join(
        accounts.select("cod_conta", *LEGAL_FLAGS), "cod_conta", "left"
    )


def _build_audit_aggregates() -> dict[str, Column]:
    stage = F.col("estagio_orcamentario")
    conditions = {
        "tax_base": F.col("is_base_receita_25"),
        "fund_revenue": mentions(F.col("cod_conta"), "fundeb")
        & mentions(stage, budget.REALISED_REVENUE),
        "education": F.col("is_despesa_mde"),
        "teacher_pay": F.col("is_fundeb_70"),
        "health": F.col("is_despesa_saude"),
        "assistance": F.col("is_bloco_assistencia"),
        "payroll": F.col("is_gasto_pessoal"),
        "education_payroll": F.col("is_gasto_pessoal") & F.col("is_despesa_mde"),
    }
    return {
        name: sum_or_zero(F.col("valor"), condition)
        for name, condition in conditions.items()
    }


def aggregate_flagged_amounts(
    fiscal: DataFrame, complementary: DataFrame, periods: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Aggregate all audit amounts per city and year. Spark prunes any unused aggregates."""
    return aggregate_latest_bimester(
        _join_account_flags(fiscal, complementary, periods, accounts),
        **_build_audit_aggregates(),
    )


def get_audited_slices(
    fiscal: DataFrame, complementary: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return the ``id_ibge`` and ``id_tempo`` keys used by ``aggregate_flagged_amounts``. Other facts do not affect it."""
    cumulative = fiscal.unionByName(complementary).filter(
        budget.is_cumulative(F.col("estagio_orcamentario"))
    )
    bimesters = periods.filter(budget.is_bimester(F.col("periodo_cod")))
    city_periods = (
        cumulative.select("id_ibge", "id_tempo").distinct().join(bimesters, "id_tempo")
    )
    period_rank = F.rank().over(
        Window.partitionBy(*CITY_YEAR_KEY).orderBy(F.desc("periodo_cod"))
    )
    return (
        city_periods.withColumn("place", period_rank)
        .filter(F.col("place") == 1)
        .select("id_ibge", "id_tempo")
    )


def aggregate_year_end_amounts(
    fiscal: DataFrame, complementary: DataFrame, periods: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute the ``aggregate_flagged_amounts`` totals for completed years, reading only closing bimesters."""
    grouped = _join_account_flags(
        fiscal, complementary, get_closing_periods(periods), accounts
    ).groupBy(*CITY_YEAR_KEY, "periodo_cod")
    return grouped.agg(
        *(amount.alias(name) for name, amount in _build_audit_aggregates().items())
    )


def audit(amounts: DataFrame, rule: MinimumSpendRule) -> DataFrame:
    """Evaluate ``rule`` for each city and year in the output of ``aggregate_flagged_amounts``."""
    spent, base = F.col(rule.spent), F.col(rule.base)
    return amounts.select(
        *CITY_YEAR_KEY,
        "periodo_cod",
        spent.alias("spent"),
        base.alias("base"),
        F.when(base > 0, ratio(spent, base)).alias("ratio"),
        rule.is_met().alias("compliant"),
        rule.shortfall().alias("shortfall"),
    )


def find_shortfall_streaks(
    year_end_amounts: DataFrame, rule: MinimumSpendRule = EDUCATION_RULE
) -> DataFrame:
    """Find each city's streaks of consecutive years that fail ``rule``, with the total shortfall per streak."""
    non_compliant = audit(year_end_amounts, rule).filter(~F.col("compliant"))
    # Gaps and islands: year minus row number is constant across consecutive years, so it identifies the streak.
    streak_id = F.col("ano") - F.row_number().over(
        Window.partitionBy("id_ibge").orderBy("ano")
    )
    return (
        non_compliant.withColumn("run", streak_id)
        .groupBy("id_ibge", "run")
        .agg(
            F.min("ano").alias("first_year"),
            F.max("ano").alias("last_year"),
            F.count("*").cast("int").alias("n_years"),
            total(F.col("shortfall")).alias("total_shortfall"),
        )
        .drop("run")
    )


def _read_flagged_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_flagged_amounts(*read_tables(spark, data_dir, *AUDITED_TABLES))


def education_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each city spent at least 25% of its tax base on education each year."""
    return audit(_read_flagged_amounts(spark, data_dir), EDUCATION_RULE)


def fundeb_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each city paid at least 70% of its FUNDEB (education fund) revenue to teachers each year."""
    return audit(_read_flagged_amounts(spark, data_dir), TEACHER_PAY_RULE)


def health_minimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit whether each city spent at least 15% of its tax base on health each year."""
    return audit(_read_flagged_amounts(spark, data_dir), HEALTH_RULE)


def spend_by_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each city's annual spending on social assistance, total payroll and education payroll."""
    return _read_flagged_amounts(spark, data_dir).select(
        *CITY_YEAR_KEY, "periodo_cod", "assistance", "payroll", "education_payroll"
    )


def shortfall_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each city's streaks of consecutive years below the education minimum, with the total shortfall of each."""
    return find_shortfall_streaks(
        aggregate_year_end_amounts(*read_tables(spark, data_dir, *AUDITED_TABLES))
    )
