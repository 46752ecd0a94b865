"""Monitoring tables built from the report stream: year-to-date spending and fetch health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import TOTAL_TYPE, total
from erario.operators.responses import (
    PULL_KEY,
    cells_to_facts,
    item_count,
    extract_selected_cells,
    is_successful,
)
from erario.scratch import checkpoint
from erario.sources.exports import create_scratch_store
from erario.sources.store import Store, Transaction
from erario.streaming.batches import replay_table, run_stream_to_store
from erario.tables import REPORT_RESPONSES, Field, Table

TOO_MANY_REQUESTS = 429

CITY_TOTALS = Table(
    "city_totals",
    (
        Field("id_ibge", "bigint"),
        Field("ano", "int"),
        Field("periodo", "int"),
        Field("load_seq", "bigint"),
        Field("spend", TOTAL_TYPE),
        Field("n_responses", "bigint"),
    ),
    key=("id_ibge", "ano"),
    partition_by="ano",
    bucket_by="id_ibge",
)

FETCH_HEALTH = Table(
    "fetch_health",
    (
        Field("fetch_day", "date"),
        *(
            Field(name, "bigint")
            for name in ("n_pulls", "n_failed", "n_throttled", "n_empty", "n_items")
        ),
        Field("alert", "boolean"),
    ),
    key=("fetch_day",),
)


def compute_year_to_date_spend(responses: DataFrame) -> DataFrame:
    """Compute year-to-date ``spend`` for each bimonthly pull that has cumulative detail rows."""
    facts = cells_to_facts(
        extract_selected_cells(responses.filter(budget.is_bimester(F.col("periodo")))),
        "ano",
        "periodo",
    )
    details = facts.filter(
        budget.is_cumulative(F.col("estagio_orcamentario"))
        & ~budget.is_parent(F.col("cod_conta"))
    )
    return (
        details.groupBy(*PULL_KEY)
        .agg(total(F.col("valor")).alias("spend"))
        .filter(F.col("spend").isNotNull())
    )


def _upsert_city_totals(transaction: Transaction, responses: DataFrame) -> None:
    updates = checkpoint(
        compute_year_to_date_spend(responses).withColumn("n_responses", F.lit(1))
    )
    affected_buckets = transaction.locate(CITY_TOTALS, updates)
    latest_pull = F.max(F.struct("periodo", "load_seq", "spend"))
    totals = (
        affected_buckets.rows.unionByName(updates)
        .groupBy(*CITY_TOTALS.key)
        .agg(latest_pull.alias("current"), F.sum("n_responses").alias("n_responses"))
        .select(*CITY_TOTALS.key, "current.*", "n_responses")
    )
    transaction.replace(affected_buckets, totals)


def track_city_totals(store: Store, reports: DataFrame) -> None:
    """Maintain spending per city and year, using the latest pull of the latest bimester.

    The output table holds all state, and each batch rewrites only the buckets for its cities and years.
    """
    run_stream_to_store(reports, store, CITY_TOTALS.name, _upsert_city_totals)


def compute_daily_fetch_health(responses: DataFrame) -> DataFrame:
    """Aggregate pulls per UTC day, setting ``alert`` when over 10% failed. Accepts batch or streaming input."""
    daily_metrics = responses.groupBy(F.to_date("fetched_at").alias("fetch_day")).agg(
        F.count("*").alias("n_pulls"),
        F.count_if(~is_successful()).alias("n_failed"),
        F.count_if(F.col("status") == TOO_MANY_REQUESTS).alias("n_throttled"),
        F.count_if(is_successful() & (item_count("anexo") == 0)).alias("n_empty"),
        F.sum(F.when(is_successful(), item_count("anexo")).otherwise(0)).alias(
            "n_items"
        ),
    )
    return daily_metrics.withColumn("alert", F.col("n_failed") * 10 > F.col("n_pulls"))


def track_fetch_health(store: Store, reports: DataFrame) -> None:
    """Maintain the daily health table. State is one row per day, so no watermark is needed and late pulls are kept.

    The number of state files is fixed by the shuffle partition count when the query first starts; a few suffice.
    """

    def overwrite_fetch_health(
        transaction: Transaction, daily_metrics: DataFrame
    ) -> None:
        transaction.overwrite(FETCH_HEALTH, daily_metrics)

    run_stream_to_store(
        compute_daily_fetch_health(reports),
        store,
        FETCH_HEALTH.name,
        overwrite_fetch_health,
        output_mode="complete",
    )


def stream_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports into a table of year-to-date education spending per city and year."""
    store = create_scratch_store(spark)
    replay_table(spark, data_dir, REPORT_RESPONSES, partial(track_city_totals, store))
    return store.read(CITY_TOTALS)


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports into a daily table of pulls, failures, throttling and empty responses."""
    store = create_scratch_store(spark)
    replay_table(spark, data_dir, REPORT_RESPONSES, partial(track_fetch_health, store))
    return store.read(FETCH_HEALTH)
