"""Education budget execution per city, by budget stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import ratio, to_amount, total
from erario.functions.text import mentions
from erario.operators.responses import (
    PULL_KEY,
    filter_latest_pulls,
    explode_report_cells,
)
from erario.sources.exports import read_table
from erario.tables import REPORT_RESPONSES

STAGES = {
    "budgeted": budget.BUDGETED,
    "committed": budget.COMMITTED,
    "liquidated": budget.LIQUIDATED,
    "paid": budget.PAID,
}


def sum_execution_by_stage(responses: DataFrame) -> DataFrame:
    """Sum the education detail lines of each report's latest pull by stage, excluding single-bimester amounts."""
    stage = F.col("coluna")
    stage_totals = (
        explode_report_cells(responses)
        .filter(
            ~budget.is_total_line(F.col("source_code"))
            & ~mentions(stage, budget.BIMESTER_ONLY)
        )
        .filter(mentions(F.col("conta"), *budget.EDUCATION_KEYWORDS))
        .withColumn("amount", to_amount(F.col("valor")))
        .groupBy(*PULL_KEY)
        .agg(
            *(
                total(F.col("amount"), mentions(stage, phrase)).alias(name)
                for name, phrase in STAGES.items()
            )
        )
        .dropna(how="all", subset=list(STAGES))
    )
    latest_totals = filter_latest_pulls(stage_totals, responses).drop("load_seq")
    return latest_totals.withColumn(
        "liquidated_share", ratio(F.col("liquidated"), F.col("committed"))
    )


def budget_execution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's budgeted, committed, liquidated and paid education amounts as separate columns."""
    return sum_execution_by_stage(read_table(spark, data_dir, REPORT_RESPONSES))
