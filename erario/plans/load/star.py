"""End-to-end load of registry and report responses into the star schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import Literal, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.numbers import TOTAL_TYPE, total
from erario.operators.responses import (
    EDUCATION_EXPENSES,
    Selection,
    explode_selected_cells,
)
from erario.plans.dashboard.totals import aggregate_city_sums, compute_headline_totals
from erario.plans.ingest.landing import deduplicate_responses
from erario.plans.load.dimensions import upsert_accounts_and_periods, upsert_cities
from erario.plans.load.facts import (
    SLICE_KEY,
    append_facts,
    get_newest_reports,
    replace_slices,
    reports_to_load,
)
from erario.plans.load.merge import merge_slices
from erario.scratch import new_scratch_path, staged, staging
from erario.sources import json_lines
from erario.sources.exports import (
    create_scratch_store,
    read_table,
    read_tables,
    working_copy,
)
from erario.sources.json_lines import REGISTRY_FEED, REPORT_FEED
from erario.sources.store import Snapshot, Store, Transaction
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    LANDED_LINES,
    PERIODS,
    QUARANTINE,
    REGISTRY_ITEM_FIELDS,
    REGISTRY_RESPONSES,
    REPORT_ITEM_FIELDS,
    REPORT_RESPONSES,
    TARGET_CITIES,
    change_history_table,
    loaded_pulls_table,
)

LoadMode = Literal["append", "replace", "merge"]


def load_reports(
    transaction: Transaction,
    reports: DataFrame,
    mode: LoadMode,
    selection: Selection = EDUCATION_EXPENSES,
    load_cities: Callable[[], None] = lambda: None,
) -> None:
    """Upsert the reports' accounts and periods, then write their facts.

    The responses are read once, concurrently with ``load_cities``. Key constraints hold by construction:
    dimensions get one row per key, facts get new ids, and accounts and periods are derived from the same
    cells as the facts. Only the city foreign key needs a lookup.
    """
    if mode not in get_args(LoadMode):
        raise ValueError(f"mode must be one of {get_args(LoadMode)}, not {mode!r}")
    spark = transaction.spark
    with staging(spark) as stage:
        staged_reports, _ = run_concurrently(
            spark,
            lambda: stage(reports_to_load(transaction, reports, selection)),
            load_cities,
        )

        def load_dimensions(*_) -> None:
            # Include the accounts and periods of superseded pulls.
            upsert_accounts_and_periods(
                transaction, explode_selected_cells(staged_reports)
            )

        if mode == "append":
            append_facts(transaction, staged_reports, FISCAL_FACTS, load_dimensions)
        else:
            newest = get_newest_reports(
                transaction, staged_reports, FISCAL_FACTS, stage
            )
            write_slices = merge_slices if mode == "merge" else replace_slices
            write_slices(transaction, newest, FISCAL_FACTS, load_dimensions)


def load_star(
    store: Store,
    registry: DataFrame,
    reports: DataFrame,
    targets: DataFrame | None = None,
    mode: LoadMode = "append",
    selection: Selection = EDUCATION_EXPENSES,
) -> None:
    """Load registry and report responses into a store atomically.

    ``append`` adds the facts of every successful pull, so a report pulled twice is counted twice.
    ``replace`` keeps only each report's latest pull and is idempotent. ``merge`` produces the same
    amounts, but rewrites only the reports that differ from the stored facts. Rows that fail validation
    go to the rejects table, and the rest of their response is still loaded.
    """
    with store.transaction() as transaction:
        load_reports(
            transaction,
            reports,
            mode,
            selection,
            partial(upsert_cities, transaction, registry, targets),
        )


def load_export(store: Store, data_dir: str, mode: LoadMode = "append") -> Snapshot:
    """Run ``load_star`` on the response and target tables in ``data_dir``, and return the resulting snapshot."""
    load_star(
        store,
        *read_tables(
            store.spark, data_dir, REGISTRY_RESPONSES, REPORT_RESPONSES, TARGET_CITIES
        ),
        mode,
    )
    return store.snapshot()


@contextmanager
def usable_responses(
    transaction: Transaction, lines: DataFrame, item_fields: tuple[str, ...]
) -> Iterator[DataFrame]:
    """Parse landed lines once, quarantine malformed ones, and yield responses deduplicated to their first delivery."""
    with staged(
        json_lines.drop_valid_raw_text(json_lines.parse_lines(lines, item_fields))
    ) as parsed:
        transaction.append(QUARANTINE, json_lines.quarantined(parsed))
        yield deduplicate_responses(parsed)


@contextmanager
def landed_responses(
    transaction: Transaction, landing: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the ``usable_responses`` of a landing folder as a (registry, reports) pair."""
    registry_lines = json_lines.read_lines(transaction.spark, landing, REGISTRY_FEED)
    report_lines = json_lines.read_lines(transaction.spark, landing, REPORT_FEED)
    with (
        usable_responses(transaction, registry_lines, REGISTRY_ITEM_FIELDS) as registry,
        usable_responses(transaction, report_lines, REPORT_ITEM_FIELDS) as reports,
    ):
        yield registry, reports


def load_landing(
    store: Store,
    landing: str,
    targets: DataFrame | None = None,
    mode: LoadMode = "append",
    selection: Selection = EDUCATION_EXPENSES,
) -> None:
    """Like ``load_star``, but read a landing folder, quarantining malformed lines and dropping duplicate deliveries."""
    with (
        store.transaction() as transaction,
        landed_responses(transaction, landing) as (registry, reports),
    ):
        load_reports(
            transaction,
            reports,
            mode,
            selection,
            partial(upsert_cities, transaction, registry, targets),
        )


def summarise_slices(snapshot: Snapshot) -> DataFrame:
    """Return the fact count, the count with a known account, and the total amount per city and period."""
    known_accounts = snapshot.read(ACCOUNTS, ["cod_conta"]).withColumn(
        "is_named", F.lit(True)
    )
    return (
        snapshot.read(FISCAL_FACTS)
        .join(known_accounts, "cod_conta", "left")
        .groupBy("id_ibge", "id_tempo")
        .agg(
            F.count("*").alias("n_facts"),
            F.count("is_named").alias("n_named"),
            total(F.col("valor")).alias("total"),
        )
        .join(snapshot.read(CITIES), "id_ibge", "left")
        .join(snapshot.read(PERIODS), "id_tempo", "left")
        .select(
            "id_ibge",
            "id_tempo",
            "nome_municipio",
            "periodo_rotulo",
            "n_facts",
            "n_named",
            "total",
        )
    )


def load_star_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into a copy of the star schema, appending every pull, and summarise the result."""
    return summarise_slices(
        load_export(working_copy(spark, data_dir), data_dir, "append")
    )


def load_star_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into a copy of the star schema, replacing reloaded reports, and summarise the result."""
    return summarise_slices(
        load_export(working_copy(spark, data_dir), data_dir, "replace")
    )


def load_star_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the responses into a copy of the star schema, rewriting only changed reports, and return each outcome.

    Returns one row per city and period with a successful pull. ``outcome`` is new, restated, emptied or unchanged,
    and ``difference`` is the change in the total. The last three columns are read back from the stored facts.
    """
    snapshot = load_export(working_copy(spark, data_dir), data_dir, "merge")
    pulls = (
        snapshot.read(loaded_pulls_table(FISCAL_FACTS))
        .groupBy(*SLICE_KEY)
        .agg(F.max("load_seq").alias("load_seq"))
    )
    changes = snapshot.read(
        change_history_table(FISCAL_FACTS),
        [*SLICE_KEY, "outcome", "n_added", "n_removed", "difference"],
    )
    facts_by_slice = snapshot.read(FISCAL_FACTS, FISCAL_FACTS.traced_columns).groupBy(
        *SLICE_KEY
    )
    slice_totals = facts_by_slice.agg(
        F.count("*").alias("n_facts"),
        F.count("load_seq").alias("n_written"),
        total(F.col("valor")).alias("total"),
    )
    reports = pulls.join(changes, list(SLICE_KEY), "left").join(
        slice_totals, list(SLICE_KEY), "left"
    )
    count_columns = {
        name: F.zeroifnull(name)
        for name in ("n_added", "n_removed", "n_facts", "n_written")
    }
    amount_columns = {
        name: F.zeroifnull(name).cast(TOTAL_TYPE) for name in ("difference", "total")
    }
    return reports.fillna({"outcome": "unchanged"}).withColumns(
        count_columns | amount_columns
    )


def refresh_and_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a copy of the star schema and return each city's headline total before and after the load."""

    def get_headline_totals(snapshot: Snapshot, suffix: str) -> DataFrame:
        totals = compute_headline_totals(
            aggregate_city_sums(snapshot.read(FISCAL_FACTS), snapshot.read(CITIES))
        )
        return totals.select(
            "nome_municipio",
            F.col("basis").alias(f"basis_{suffix}"),
            F.col("total_mde").alias(f"total_{suffix}"),
        )

    store = working_copy(spark, data_dir)
    before = get_headline_totals(store.snapshot(), "before")
    after = get_headline_totals(load_export(store, data_dir, "append"), "after")
    return before.join(after, "nome_municipio", "full_outer")


def load_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new star schema from the landed JSON lines, and return its facts enriched with dimension names."""
    landing = new_scratch_path(spark, "landing")
    store = create_scratch_store(spark)
    for feed in (REGISTRY_FEED, REPORT_FEED):
        json_lines.write_feed_lines(
            read_table(spark, data_dir, LANDED_LINES), landing, feed, in_order=True
        )
    load_landing(store, landing)
    snapshot = store.snapshot()
    return (
        snapshot.read(FISCAL_FACTS, FISCAL_FACTS.traced_columns)
        .join(snapshot.read(CITIES), "id_ibge", "left")
        .join(snapshot.read(PERIODS), "id_tempo", "left")
        .join(snapshot.read(ACCOUNTS), "cod_conta", "left")
        .select(
            "load_seq",
            "item_pos",
            "id_ibge",
            "nome_municipio",
            "id_tempo",
            "periodo_rotulo",
            "cod_conta",
            "nome_conta",
            "estagio_orcamentario",
            "valor",
        )
    )
