"""Regressions of school scores on cost per student: cross-sectional, covariate-adjusted and fixed-effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.regression import fit_two_way_fixed_effects, with_fitted_values
from erario.plans.outcomes.costs import (
    COST_TABLES,
    compute_full_year_costs,
    compute_positive_costs,
)
from erario.plans.spending.annual import CITY_YEAR_KEY
from erario.scratch import checkpoint
from erario.sources.exports import read_tables


def _unpivot_scores(costs: DataFrame) -> DataFrame:
    """Unpivot scores to one row per city, year and school stage: ``iniciais`` (early) or ``finais`` (late grades)."""
    scores = [
        F.col(f"nota_ideb_anos_{grades}").cast("double").alias(grades)
        for grades in ("iniciais", "finais")
    ]
    return costs.unpivot([*CITY_YEAR_KEY, "cost"], scores, "grades", "ideb").filter(
        F.col("ideb").isNotNull()
    )


def fit_cost_score_regressions(costs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of score on cost and compute their correlation, per year and school stage."""
    costs_vary, scores_vary = (F.min(name) < F.max(name) for name in ("cost", "ideb"))
    correlation = F.try_divide(
        F.covar_pop("ideb", "cost"), F.stddev_pop("ideb") * F.stddev_pop("cost")
    )
    return (
        _unpivot_scores(costs)
        .groupBy("ano", "grades")
        .agg(
            F.count("*").alias("n_cities"),
            F.avg("cost").alias("mean_cost"),
            F.avg("ideb").alias("mean_ideb"),
            F.when(costs_vary, F.regr_slope("ideb", "cost")).alias("slope"),
            F.when(costs_vary, F.regr_intercept("ideb", "cost")).alias("intercept"),
            F.when(costs_vary & scores_vary, correlation).alias("correlation"),
        )
    )


def predict_expected_scores(costs: DataFrame) -> DataFrame:
    """Predict early-grade scores from socioeconomic index, cost and enrolment, fitting one model per year."""
    predictors = {
        "social_index": F.col("nivel_socioeconomico_inse").cast("double"),
        "log_cost": F.log("cost"),
        "log_enrolment": F.log("enrolment"),
    }
    observations = costs.withColumns(
        {**predictors, "ideb": F.col("nota_ideb_anos_iniciais")}
    )
    observations = checkpoint(
        observations.select(*CITY_YEAR_KEY, "ideb", *predictors).dropna()
    )
    fitted = with_fitted_values(
        observations, "expected_ideb", "ideb", list(predictors), by=["ano"]
    )
    return fitted.select(
        *CITY_YEAR_KEY, F.col("n_rows").alias("n_cities"), "ideb", "expected_ideb"
    )


def estimate_within_city_effect(costs: DataFrame) -> DataFrame:
    """Estimate the score change per unit of log cost for each school stage, with city and year fixed effects."""
    panel = _unpivot_scores(costs).select(
        "grades", *CITY_YEAR_KEY, F.log("cost"), "ideb"
    )
    effects = fit_two_way_fixed_effects(panel.toDF("group", "unit", "period", "x", "y"))
    return effects.withColumnsRenamed(
        {"group": "grades", "n_units": "n_cities", "n_periods": "n_years"}
    )


def cost_vs_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress school scores on cost per student across cities, for each year and school stage."""
    return fit_cost_score_regressions(
        compute_positive_costs(*read_tables(spark, data_dir, *COST_TABLES))
    )


def expected_ideb_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's actual score with the score predicted from its socioeconomic level, cost and enrolment."""
    return predict_expected_scores(
        compute_full_year_costs(*read_tables(spark, data_dir, *COST_TABLES))
    )


def spend_effect_within_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how scores vary with cost within a city, controlling for nationwide year effects."""
    return estimate_within_city_effect(
        compute_full_year_costs(*read_tables(spark, data_dir, *COST_TABLES))
    )
