"""Reports that combine compliance audit results with spending and IDEB school scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions.numbers import ratio
from erario.operators.calendar import cross_join_periods
from erario.plans.compliance.minimums import (
    AUDITED_TABLES,
    EDUCATION_RULE,
    VERDICT_RULES,
    audit,
    aggregate_year_end_amounts,
    aggregate_flagged_amounts,
)
from erario.plans.outcomes.costs import compute_student_costs
from erario.plans.spending.annual import CITY_YEAR_KEY, compute_annual_spend
from erario.scratch import new_scratch_path
from erario.sources.exports import read_tables
from erario.tables import CITIES, INDICATORS


def _select_ideb_scores(indicators: DataFrame) -> DataFrame:
    return indicators.select(
        *CITY_YEAR_KEY, F.col("nota_ideb_anos_iniciais").alias("ideb")
    ).dropna()


def scorecard(
    cities: DataFrame,
    periods: DataFrame,
    costs: DataFrame,
    amounts: DataFrame,
    indicators: DataFrame,
) -> DataFrame:
    """Build one row for every city and year, including those with missing data.

    IDEB scores are published every two years, so each row uses the latest score as of its year.
    """
    compliance_flags = amounts.select(
        *CITY_YEAR_KEY,
        *(rule.is_met().alias(name) for name, rule in VERDICT_RULES.items()),
    )
    score_history = (
        _select_ideb_scores(indicators)
        .groupBy("id_ibge")
        .agg(F.collect_set(F.struct("ano", "ideb")).alias("scores"))
    )
    latest_score = F.array_max(
        F.filter("scores", lambda score: score["ano"] <= F.col("ano"))
    )
    return (
        cross_join_periods(
            cities.join(score_history, "id_ibge", "left"), periods.select("ano")
        )
        .withColumn("score", latest_score)
        .join(costs.select(*CITY_YEAR_KEY, "spend", "cost"), CITY_YEAR_KEY, "left")
        .join(compliance_flags, CITY_YEAR_KEY, "left")
        .select(
            *CITY_YEAR_KEY,
            "nome_municipio",
            "uf",
            "spend",
            "cost",
            *VERDICT_RULES,
            sum(
                F.col(name).eqNullSafe(False).cast("int") for name in VERDICT_RULES
            ).alias("n_breaches"),
            "score.ideb",
            F.col("score.ano").alias("ideb_year"),
        )
    )


def compute_score_gains(
    year_end_amounts: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Aggregate two-year IDEB gains by year and by how many of the two completed years met the education minimum."""
    city_window = Window.partitionBy("id_ibge").orderBy("ano")
    score_pairs = (
        _select_ideb_scores(indicators)
        .withColumn("start", F.first("ideb").over(city_window.rangeBetween(-2, -2)))
        .dropna()
    )
    compliant = F.col("compliant").cast("int")
    compliance_counts = (
        audit(year_end_amounts, EDUCATION_RULE)
        .select(
            *CITY_YEAR_KEY,
            (
                compliant + F.first(compliant).over(city_window.rangeBetween(-1, -1))
            ).alias("years_compliant"),
        )
        .dropna()
    )
    gain = F.col("ideb") - F.col("start")
    return (
        score_pairs.join(compliance_counts, CITY_YEAR_KEY)
        .groupBy("ano", "years_compliant")
        .agg(
            F.count("*").alias("n_cities"),
            F.count_if(gain > 0).alias("n_improved"),
            ratio(F.sum("start"), F.count("*")).alias("mean_start"),
            ratio(F.sum(gain), F.count("*")).alias("mean_gain"),
        )
    )


def city_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a table of spending, cost per student, the three audit results and the IDEB score per city and year."""
    fiscal, complementary, periods, accounts, cities, indicators = read_tables(
        spark, data_dir, *AUDITED_TABLES, CITIES, INDICATORS
    )
    costs = compute_student_costs(compute_annual_spend(fiscal, periods), indicators)
    scorecard_df = scorecard(
        cities,
        periods,
        costs,
        aggregate_flagged_amounts(fiscal, complementary, periods, accounts),
        indicators,
    )
    output_path = new_scratch_path(spark, "scorecard")
    scorecard_df.write.parquet(output_path)
    return spark.read.schema(scorecard_df.schema).parquet(output_path)


def compliance_vs_ideb_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare IDEB score gains between cities that met the education minimum and those that did not."""
    *audited_dfs, indicators = read_tables(spark, data_dir, *AUDITED_TABLES, INDICATORS)
    return compute_score_gains(aggregate_year_end_amounts(*audited_dfs), indicators)
