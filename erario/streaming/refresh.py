"""Incremental loads of the star schema from streams of registry pages and reports.

Each micro-batch reads and rewrites only the buckets of the affected cities and accounts, so its cost
scales with the batch size rather than the store size.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import files
from erario.functions.numbers import total
from erario.operators.responses import EDUCATION_EXPENSES, Selection
from erario.plans.load.changes import read_with_versions
from erario.plans.load.dimensions import upsert_cities
from erario.plans.load.star import LoadMode, load_reports, usable_responses
from erario.sources.exports import read_table, working_copy
from erario.sources.json_lines import (
    REGISTRY_FEED,
    REPORT_FEED,
    stream_lines,
    with_line_ids,
)
from erario.sources.store import Store, Transaction
from erario.streaming.batches import replay_table, run_stream_to_store
from erario.tables import (
    CITIES,
    FISCAL_FACTS,
    REGISTRY_ITEM_FIELDS,
    REGISTRY_RESPONSES,
    REPORT_ITEM_FIELDS,
    REPORT_RESPONSES,
    TARGET_CITIES,
)


def refresh_cities(
    store: Store, registry: DataFrame, targets: DataFrame | None = None
) -> None:
    """Upsert cities from newly landed registry pages. A late-arriving page never overwrites a newer one."""
    run_stream_to_store(
        registry, store, "cities", partial(upsert_cities, targets=targets)
    )


def refresh_facts(
    store: Store,
    reports: DataFrame,
    selection: Selection = EDUCATION_EXPENSES,
    mode: LoadMode = "replace",
) -> None:
    """Load newly landed reports. In replace or merge mode, a late-arriving pull never overwrites a newer one."""
    run_stream_to_store(
        reports, store, "facts", partial(load_reports, mode=mode, selection=selection)
    )


def refresh_from_landing(
    store: Store,
    landing_dir: str,
    targets: DataFrame | None = None,
    selection: Selection = EDUCATION_EXPENSES,
    mode: LoadMode = "replace",
) -> None:
    """Load the JSON Lines files that have landed since the last refresh: the registry first, then the reports."""

    def load_registry_lines(transaction: Transaction, lines: DataFrame) -> None:
        with usable_responses(
            transaction, with_line_ids(lines), REGISTRY_ITEM_FIELDS
        ) as registry:
            upsert_cities(transaction, registry, targets)

    def load_report_lines(transaction: Transaction, lines: DataFrame) -> None:
        with usable_responses(
            transaction, with_line_ids(lines), REPORT_ITEM_FIELDS
        ) as reports:
            load_reports(transaction, reports, mode, selection)

    for feed, load_lines in (
        (REGISTRY_FEED, load_registry_lines),
        (REPORT_FEED, load_report_lines),
    ):
        if files.exists(store.spark, f"{landing_dir}/{feed}"):
            run_stream_to_store(
                stream_lines(store.spark, landing_dir, feed),
                store,
                f"landed_{feed}",
                load_lines,
            )


def stream_municipality_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the registry into a copy of the city dimension; ``load_seq`` identifies each row's source page."""
    store = working_copy(spark, data_dir)
    targets = read_table(spark, data_dir, TARGET_CITIES)
    replay_table(
        spark,
        data_dir,
        REGISTRY_RESPONSES,
        partial(refresh_cities, store, targets=targets),
    )
    return read_with_versions(store.snapshot(), CITIES)


def stream_refresh_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the reports into a copy of the star schema and aggregate its facts per city and period."""
    store = working_copy(spark, data_dir)
    replay_table(spark, data_dir, REPORT_RESPONSES, partial(refresh_facts, store))
    grouped_facts = store.read(FISCAL_FACTS, FISCAL_FACTS.traced_columns).groupBy(
        "id_ibge", "id_tempo"
    )
    return grouped_facts.agg(
        F.max("load_seq").alias("load_seq"),
        F.count("*").alias("n_facts"),
        total(F.col("valor")).alias("total"),
    )
