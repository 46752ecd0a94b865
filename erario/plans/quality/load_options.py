"""Measure the impact of optional load settings before enabling them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import is_nonzero_number, to_amount, sum_or_zero
from erario.functions.text import slug
from erario.operators.responses import (
    EDUCATION_EXPENSES,
    PULL_KEY,
    cells_to_facts,
    extract_selected_cells,
    filter_latest_pulls,
    explode_report_cells,
)
from erario.plans.dashboard.totals import (
    select_headline_total,
    build_headline_aggregates,
)
from erario.sources.exports import read_table
from erario.tables import REPORT_RESPONSES


def measure_accent_folding_effect(responses: DataFrame) -> DataFrame:
    """Compute the headline total of each report's latest pull with both default and accent-folded account keys."""
    facts = cells_to_facts(
        extract_selected_cells(responses), "ano", "periodo", "nome_conta"
    )
    facts = facts.withColumns(
        {
            "default": F.col("cod_conta"),
            "folded": slug(F.col("nome_conta"), fold_accents=True),
        }
    )
    aggregates = []
    for key_column in ("default", "folded"):
        basis, amount = select_headline_total(
            **build_headline_aggregates(F.col(key_column))
        )
        aggregates += [
            basis.alias(f"basis_{key_column}"),
            amount.alias(f"total_{key_column}"),
        ]
    totals = facts.groupBy(*PULL_KEY).agg(
        F.count("valor").alias("n_amounts"), *aggregates
    )
    return filter_latest_pulls(totals.filter(F.col("n_amounts") > 0), responses).drop(
        "load_seq", "n_amounts"
    )


def measure_annex_filter_effect(
    responses: DataFrame, annex: str = budget.EDUCATION_ANNEX
) -> DataFrame:
    """Compute each pull's fact count and total amount, with and without the ``annex`` filter."""
    cells = explode_report_cells(
        responses,
        all=EDUCATION_EXPENSES,
        annex=replace(EDUCATION_EXPENSES, annex=annex),
    )
    facts = cells.filter(
        (F.col("all") | F.col("annex")) & is_nonzero_number(F.col("valor"))
    )
    aggregates = []
    for flag_column in ("all", "annex"):
        amount = sum_or_zero(F.col("amount"), F.col(flag_column))
        aggregates += [
            F.count_if(flag_column).alias(f"n_{flag_column}"),
            amount.alias(f"total_{flag_column}"),
        ]
    return (
        facts.withColumn("amount", to_amount(F.col("valor")))
        .groupBy(*PULL_KEY)
        .agg(*aggregates)
    )


def folded_education_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the double counting caused by dropping accented letters from account keys.

    The default key for "Educação" is ``educao``, which the reports don't recognise as the parent account
    ``educacao`` and therefore sum with its children. Accent folding produces the correct parent key.
    """
    return measure_accent_folding_effect(read_table(spark, data_dir, REPORT_RESPONSES))


def facts_by_source_annex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each pull's facts would change if only the cells of the education annex were loaded."""
    return measure_annex_filter_effect(read_table(spark, data_dir, REPORT_RESPONSES))
