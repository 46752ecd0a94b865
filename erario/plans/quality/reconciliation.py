"""Reconcile reports internally, against other reports and against the stored facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.labels import period_key
from erario.functions.numbers import TOTAL_TYPE, to_amount, total
from erario.functions.text import mentions, strip
from erario.operators.groups import with_group_aggregates
from erario.operators.ordering import with_previous_value
from erario.operators.responses import (
    PULL_KEY,
    REQUEST_KEY,
    explode_items,
    cells_to_facts,
    item_count,
    extract_selected_cells,
    get_latest_pulls,
    filter_latest_pulls,
    explode_report_cells,
    is_successful,
)
from erario.plans.load.facts import validate_facts
from erario.plans.spending.annual import (
    CITY_YEAR_KEY,
    get_bimester_facts,
    get_facts_in_periods,
)
from erario.scratch import checkpoint
from erario.sources.exports import read_table, read_tables
from erario.tables import FISCAL_FACTS, PERIODS, REPORT_RESPONSES


def reconcile_totals_with_details(responses: DataFrame) -> DataFrame:
    """Compare each report's declared year-to-date education total with the sum of its detail lines."""
    stage = F.col("coluna")
    amount = F.col("amount")
    is_total = F.col("is_total")
    pull_totals = (
        explode_report_cells(responses)
        .filter(mentions(stage, budget.LIQUIDATED) & budget.is_cumulative(stage))
        .filter(mentions(F.col("conta"), *budget.EDUCATION_KEYWORDS))
        .withColumns(
            {
                "amount": to_amount(F.col("valor")),
                "is_total": budget.is_total_line(F.col("source_code")),
            }
        )
        .groupBy(*PULL_KEY)
        .agg(
            total(amount, is_total).alias("declared_total"),
            total(amount, ~is_total).alias("detail_total"),
            F.count(F.when(~is_total, amount)).alias("n_details"),
        )
        .withColumn(
            "difference",
            (F.col("declared_total") - F.col("detail_total")).cast(TOTAL_TYPE),
        )
        .filter(F.col("difference").isNotNull())
    )
    return (
        filter_latest_pulls(pull_totals, responses)
        .drop("load_seq")
        .withColumn("agrees", F.col("difference") == 0)
    )


def find_bimester_mismatches(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return accounts whose change in year-to-date amount differs from the reported single-bimester amount."""
    stage = F.col("estagio_orcamentario")
    bimester = F.col("periodo_cod")
    account_year_key = ["id_ibge", "cod_conta", "ano"]
    previous_bimester_window = (
        Window.partitionBy(*account_year_key).orderBy(bimester).rangeBetween(-1, -1)
    )
    previous = (
        F.when(bimester == 1, 0)
        .otherwise(F.first("cumulative").over(previous_bimester_window))
        .cast(TOTAL_TYPE)
    )
    difference = (
        F.col("cumulative") - F.col("previous_cumulative") - F.col("in_bimester")
    )
    return (
        get_bimester_facts(facts.filter(F.col("cod_conta").isNotNull()), periods)
        .groupBy(*account_year_key, bimester)
        .agg(
            total(F.col("valor"), budget.is_cumulative(stage)).alias("cumulative"),
            total(F.col("valor"), mentions(stage, budget.BIMESTER_ONLY)).alias(
                "in_bimester"
            ),
        )
        .select(
            *account_year_key,
            bimester,
            "cumulative",
            previous.alias("previous_cumulative"),
            "in_bimester",
        )
        .withColumn("difference", difference.cast(TOTAL_TYPE))
        .filter(F.col("difference") != 0)
    )


def find_restatements(responses: DataFrame) -> DataFrame:
    """Return the cells that differ between consecutive successful, non-empty pulls of a report.

    Pulls are paired using only their keys. A pull supplies the new values for its own pair and the
    old values for the next pair, so a single aggregation aligns both sides, and a report pulled only
    once is never exploded.
    """
    pulls = responses.filter(is_successful() & (item_count("anexo") > 0)).select(
        *PULL_KEY
    )
    pairs = with_previous_value(pulls, "previous_seq", "load_seq", REQUEST_KEY).filter(
        F.col("previous_seq").isNotNull()
    )
    pair_sides = pairs.withColumn(
        "side_seq", F.explode(F.array("previous_seq", "load_seq"))
    )
    bodies = responses.select(F.col("load_seq").alias("side_seq"), "status", "body")
    # Response bodies compress so well that Spark would broadcast them. A sort-merge join holds neither side in memory.
    paired_bodies = bodies.join(pair_sides.hint("merge"), "side_seq")
    is_new = F.col("side_seq") == F.col("load_seq")
    amount = F.col("amount")
    old, new = F.col("old_value"), F.col("new_value")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        explode_items(paired_bodies, ["conta", "coluna", "valor"])
        .dropna(subset=["conta", "coluna"])
        .withColumn("amount", to_amount(F.col("valor")))
        .groupBy(
            *PULL_KEY,
            "previous_seq",
            strip(F.col("conta")).alias("conta"),
            strip(F.col("coluna")).alias("coluna"),
        )
        .agg(
            total(amount, ~is_new).alias("old_value"),
            total(amount, is_new).alias("new_value"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "load_seq",
            "conta",
            "coluna",
            "previous_seq",
            *REQUEST_KEY,
            change_type.alias("change"),
            old,
            new,
        )
    )


def store_against_source(responses: DataFrame, facts: DataFrame) -> DataFrame:
    """Compare each report's latest successful pull with the stored facts for its city and period, as multisets.

    Both sides are counted per account, stage and amount in one aggregation to avoid a fact-to-fact join.
    """
    report_key = ["id_ibge", "id_tempo"]
    match_columns = ["cod_conta", "estagio_orcamentario", "valor"]
    pulls = get_latest_pulls(responses).withColumn(
        "id_tempo", period_key(F.col("ano"), F.col("periodo"))
    )
    source = (
        validate_facts(cells_to_facts(extract_selected_cells(responses)), None)
        .accepted()
        .join(pulls, "load_seq", "left_semi")
    )
    stored = (
        facts.groupBy(*report_key, *match_columns)
        .agg(F.count("*").alias("n_stored"))
        .join(pulls, report_key)
    )
    n_source = F.col("n_source")
    n_stored = F.col("n_stored")
    fact_counts = (
        source.select(
            "load_seq",
            *match_columns,
            F.lit(1).alias("n_source"),
            F.lit(0).alias("n_stored"),
        )
        .union(stored.select("load_seq", *match_columns, F.lit(0), n_stored))
        .groupBy("load_seq", *match_columns)
        .agg(F.sum(n_source).alias("n_source"), F.sum(n_stored).alias("n_stored"))
    )
    metrics = {
        "n_source": F.sum(n_source),
        "n_stored": F.sum(n_stored),
        "n_missing": F.sum(F.greatest(n_source - n_stored, F.lit(0))),
        "n_surplus": F.sum(F.greatest(n_stored - n_source, F.lit(0))),
        "source_total": total(F.col("valor") * n_source),
        "stored_total": total(F.col("valor") * n_stored),
    }
    has_store_only_facts = F.bool_or(n_source == 0).alias("has_foreign")
    pull_metrics = fact_counts.groupBy("load_seq").agg(
        has_store_only_facts, *(expr.alias(name) for name, expr in metrics.items())
    )
    state = (
        F.when(F.col("n_missing") + F.col("n_surplus") == 0, "equal")
        .when(n_stored == 0, "not_loaded")
        .when(n_source == 0, "withdrawn")
        .when((F.col("n_missing") == 0) & ~F.col("has_foreign"), "repeated")
        .otherwise("differs")
    )
    comparison = pulls.join(pull_metrics, "load_seq", "left").withColumns(
        {name: F.zeroifnull(name) for name in metrics}
    )
    return comparison.select(*REQUEST_KEY, "load_seq", *metrics, state.alias("state"))


def reconcile_annual_with_closing(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Compare each account's liquidated amount in the annual accounts and the last bimester, for city-years with both."""
    stage = F.col("estagio_orcamentario")
    is_annual = F.col("periodo_cod") == budget.ANNUAL_ACCOUNTS
    annual = F.col("annual_amount")
    closing = F.col("closing_amount")
    liquidated_facts = facts.filter(
        F.col("cod_conta").isNotNull() & mentions(stage, budget.LIQUIDATED)
    )
    year_end_periods = periods.filter(
        is_annual | (F.col("periodo_cod") == budget.LAST_BIMESTER)
    )
    amounts = checkpoint(
        get_facts_in_periods(liquidated_facts, year_end_periods)
        .filter(is_annual | budget.is_cumulative(stage))
        .groupBy(*CITY_YEAR_KEY, "cod_conta")
        .agg(
            total(F.col("valor"), is_annual).alias("annual_amount"),
            total(F.col("valor"), ~is_annual).alias("closing_amount"),
        )
    )
    outcome = (
        F.when(closing.isNull(), "annual_only")
        .when(annual.isNull(), "closing_only")
        .when(annual == closing, "agrees")
        .otherwise("differs")
    )
    difference = (F.zeroifnull(annual) - F.zeroifnull(closing)).cast(TOTAL_TYPE)
    flagged_amounts = with_group_aggregates(
        amounts,
        CITY_YEAR_KEY,
        (F.least(F.count(annual), F.count(closing)) > 0).alias("has_both"),
    )
    return flagged_amounts.filter("has_both").select(
        *amounts.columns, difference.alias("difference"), outcome.alias("outcome")
    )


def reconcile_store_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the reports that were never loaded, were loaded repeatedly, or no longer match their latest pull."""
    return store_against_source(
        *read_tables(spark, data_dir, REPORT_RESPONSES, FISCAL_FACTS)
    )


def reconcile_annual_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each city's annual accounts declare the same spending per account as its last bimonthly report."""
    return reconcile_annual_with_closing(
        *read_tables(spark, data_dir, FISCAL_FACTS, PERIODS)
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the declared education total equals the sum of the detail lines in each report's latest pull."""
    return reconcile_totals_with_details(read_table(spark, data_dir, REPORT_RESPONSES))


def reconcile_bimesters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored accounts whose cumulative and single-bimester amounts are inconsistent."""
    return find_bimester_mismatches(
        *read_tables(spark, data_dir, FISCAL_FACTS, PERIODS)
    )


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the cells that a city added, removed or restated between successive pulls of a report."""
    return find_restatements(read_table(spark, data_dir, REPORT_RESPONSES))
