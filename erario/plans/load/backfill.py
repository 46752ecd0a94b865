"""Backfill periods in batches, so that an interrupted run can resume from its last commit."""

from __future__ import annotations

from collections.abc import Callable
from contextlib import suppress
from dataclasses import replace
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.labels import period_key
from erario.functions.numbers import TOTAL_TYPE, total
from erario.operators.responses import (
    EDUCATION_EXPENSES,
    Selection,
    explode_selected_cells,
    is_successful,
)
from erario.plans.load.dimensions import upsert_accounts_and_periods, upsert_cities
from erario.plans.load.facts import number_facts, reports_to_load
from erario.scratch import staging
from erario.sources.exports import read_tables, working_copy
from erario.sources.store import Snapshot, Store
from erario.tables import (
    CITIES,
    FISCAL_FACTS,
    REGISTRY_RESPONSES,
    REJECTS,
    REPORT_RESPONSES,
    TARGET_CITIES,
)


class BackfillStopped(Exception):
    """Raised when a backfill is stopped on request. The current batch of periods is not committed."""


def backfill_star(
    store: Store,
    registry: DataFrame,
    reports: DataFrame,
    targets: DataFrame | None = None,
    *,
    name: str = "backfill",
    selection: Selection = EDUCATION_EXPENSES,
    periods_per_commit: int = 1,
    should_stop: Callable[[str], bool] = lambda period: False,
) -> None:
    """Load the responses into a store: upsert the dimensions, then append the facts in period order.

    Each step commits its output atomically with a progress marker stored under ``name``. A rerun therefore
    skips completed steps, never sees partial writes, and is a no-op once everything is loaded. A higher
    ``periods_per_commit`` makes better use of a large cluster but loses more work on interruption; the facts
    and their ids are unaffected. ``should_stop`` is called with each period, such as ``2023-4``, after its
    files are written and before they are committed.
    """
    if periods_per_commit < 1:
        raise ValueError("a commit needs at least one period")
    cities_marker, dimensions_marker, facts_marker = (
        f"{name}/{step}" for step in ("cities", "dimensions", "facts")
    )
    markers = store.snapshot().marks
    if cities_marker not in markers:
        with store.transaction() as transaction:
            upsert_cities(transaction, registry, targets)
            transaction.marks[cities_marker] = True

    period_name = F.concat_ws("-", "ano", "periodo")
    pending = reports.filter(~period_name.isin(markers.get(facts_marker, [])))
    if pending.isEmpty():
        return

    with staging(store.spark) as stage:
        # Partition the pending reports by period in one pass, so that each batch reads only its own periods' items.
        staged_reports = stage(
            reports_to_load(store.snapshot(), pending, selection).withColumn(
                "period", period_name
            ),
            "period",
        )
        input_fingerprint = list(reports.agg(F.count("*"), F.max("load_seq")).first())
        if markers.get(dimensions_marker) != input_fingerprint:
            with store.transaction() as transaction:
                upsert_accounts_and_periods(
                    transaction, explode_selected_cells(staged_reports)
                )
                transaction.marks[dimensions_marker] = input_fingerprint

        # Validate and number the facts for all periods up front, so that each batch only has to write.
        new_facts, n_written = (
            number_facts(
                FISCAL_FACTS,
                staged_reports,
                store.read(CITIES),
                stage,
                ["ano", "periodo", "load_seq"],
            ),
            0,
        )
        fact_counts = pending.select("ano", "periodo").unionByName(
            new_facts.offsets, allowMissingColumns=True
        )
        fact_counts = (
            fact_counts.groupBy("ano", "periodo")
            .agg(F.zeroifnull(F.sum("n_facts")).alias("size"))
            .sort("ano", "periodo")
        )
        for batch in map(
            dict,
            batched(
                fact_counts.select(period_name, "size").toLocalIterator(),
                periods_per_commit,
            ),
        ):
            in_batch, n_facts = F.col("period").isin(*batch), sum(batch.values())
            offsets = new_facts.offsets.filter(in_batch).withColumn(
                "offset", F.col("offset") - n_written
            )
            with store.transaction() as transaction:
                replace(
                    new_facts,
                    reports=staged_reports.filter(in_batch),
                    offsets=offsets,
                    count=n_facts,
                ).append(transaction)
                if any(map(should_stop, batch)):
                    raise BackfillStopped(*batch)
                transaction.marks.setdefault(facts_marker, []).extend(batch)
            n_written += n_facts


def summarise_backfill(snapshot: Snapshot, reports: DataFrame) -> DataFrame:
    """Summarise each period in ``reports``: its responses, their loaded and rejected facts, and all stored facts."""
    facts = snapshot.read(FISCAL_FACTS, FISCAL_FACTS.traced_columns)
    loaded_totals = facts.groupBy("load_seq").agg(
        F.count("*").alias("loaded"), total(F.col("valor")).alias("amount")
    )
    rejects = snapshot.read(REJECTS).filter(F.col("table_name") == FISCAL_FACTS.name)
    rejected_counts = rejects.groupBy("load_seq").agg(F.count("*").alias("rejected"))
    stored_counts = facts.groupBy("id_tempo").agg(F.count("*").alias("n_stored"))
    return (
        reports.join(loaded_totals, "load_seq", "left")
        .join(rejected_counts, "load_seq", "left")
        .groupBy("ano", "periodo")
        .agg(
            F.count("*").alias("n_responses"),
            F.count_if(~is_successful()).alias("n_failed"),
            F.zeroifnull(F.sum("loaded")).alias("n_loaded"),
            F.zeroifnull(F.sum("amount")).cast(TOTAL_TYPE).alias("total_loaded"),
            F.zeroifnull(F.sum("rejected")).alias("n_rejected"),
        )
        .join(
            stored_counts,
            period_key(F.col("ano"), F.col("periodo")) == F.col("id_tempo"),
            "left",
        )
        .drop("id_tempo")
        .fillna({"n_stored": 0})
    )


def load_star_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a restart: backfill a copy of the star schema, stop before the middle period commits, and resume.

    Returns the per-period summary of the final store, which matches that of an uninterrupted load.
    """
    store = working_copy(spark, data_dir)
    registry, reports, targets = read_tables(
        spark, data_dir, REGISTRY_RESPONSES, REPORT_RESPONSES, TARGET_CITIES
    )
    periods_before_stop = reports.select("ano", "periodo").distinct().count() // 2
    stop_signals = iter([False] * periods_before_stop + [True])

    def run_backfill() -> None:
        backfill_star(
            store,
            registry,
            reports,
            targets,
            should_stop=lambda period: next(stop_signals, False),
        )

    with suppress(BackfillStopped):
        run_backfill()
    run_backfill()
    return summarise_backfill(store.snapshot(), reports)
