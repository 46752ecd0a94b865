"""Validate new facts and write them to a fact table.

The functions here take ``reports``: a staged result of ``reports_to_load``, with one row per pull. Facts
stay nested in that row until they are written, so they can be counted and assigned ids without a sort.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.operators.constraints import ValidationResult, is_valid_sql, validate
from erario.operators.groups import bloom_prefilter
from erario.operators.ordering import with_offsets
from erario.operators.responses import (
    EDUCATION_EXPENSES,
    FACT_COLUMNS,
    FUNDING_REVENUE,
    OTHER_EXPENSES,
    Selection,
    explode_selected_cells,
    cells_to_facts,
    extract_selected_cells,
    build_selected_reports,
    get_latest_pulls,
)
from erario.plans.load.changes import get_latest_versions, log_versions
from erario.plans.load.dimensions import (
    insert_accounts_and_periods,
    upsert_accounts_and_periods,
)
from erario.scratch import StageFn, staged, staging
from erario.sources.exports import create_scratch_store, read_table, working_copy
from erario.sources.store import Snapshot, Store, Transaction
from erario.tables import (
    CITIES,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    FOLDED_KEYS_MARKER,
    REJECTS,
    REPORT_RESPONSES,
    Table,
    loaded_pulls_table,
)

AUDITED_SELECTIONS = (FUNDING_REVENUE, OTHER_EXPENSES)

# Callback that receives the cells being loaded and writes the accounts and periods they reference.
DimensionLoader = Callable[[Transaction, DataFrame], None]

# The key shared by all facts of a report (its slice), and the fields that vary per fact.
SLICE_KEY = ("id_ibge", "id_tempo")
CELL_FIELDS = ("cod_conta", "anexo_origem", "estagio_orcamentario", "valor")


def validate_facts(
    facts: DataFrame, cities: DataFrame | None, table: Table = FISCAL_FACTS
) -> ValidationResult:
    """Validate string lengths, amount ranges and, if ``cities`` is given, the city foreign key."""
    result = validate(facts, table, null_on_overflow=["valor"])
    return result if cities is None else result.referring_to(cities, "id_ibge")


def filter_valid_cells() -> Column:
    """Filter a report's cells to those that have an amount and satisfy the fact table constraints."""
    return F.expr(
        f"filter(cells, cell -> cell.has_amount AND {is_valid_sql('cell', FISCAL_FACTS, CELL_FIELDS, ['valor'])})"
    )


def reports_to_load(
    snapshot: Snapshot, responses: DataFrame, *selections: Selection
) -> DataFrame:
    """Run ``build_selected_reports`` with the store's account key format and add the valid fact count as ``n_facts``."""
    if snapshot.marks.get(FOLDED_KEYS_MARKER):
        selections = [replace(selection, fold_accents=True) for selection in selections]
    return build_selected_reports(responses, *selections).withColumn(
        "n_facts", F.array_size(filter_valid_cells())
    )


@dataclass(frozen=True)
class FactBatch:
    """A batch of ``count`` valid facts from ``reports``. ``offsets`` holds each pull's starting offset in the batch."""

    table: Table
    reports: DataFrame
    cities: DataFrame | None
    offsets: DataFrame
    count: int

    def with_ids(self, transaction: Transaction) -> DataFrame:
        """Reserve an id range and return the facts with ids derived from their pull's offset and their position in it."""
        transaction.make_room(
            self.table, self.offsets, at_most=self.count, size="n_facts"
        )
        first_id = transaction.reserve_ids(self.table, self.count)
        exploded = self.reports.join(
            self.offsets.select("load_seq", "offset"), "load_seq"
        ).select(
            "load_seq",
            "id_ibge",
            "id_tempo",
            "offset",
            F.posexplode(filter_valid_cells()).alias("place", "cell"),
        )
        return exploded.selectExpr(
            f"offset + place + {first_id} AS id_fato",
            "load_seq",
            "id_ibge",
            "id_tempo",
            "cell.*",
        )

    def write_rejects(self, transaction: Transaction) -> None:
        """Write invalid facts and their reasons to the rejects table. Skip the write if the batch has no facts at all."""
        facts = cells_to_facts(explode_selected_cells(self.reports))
        if self.count or not facts.isEmpty():
            transaction.append(
                REJECTS, validate_facts(facts, self.cities, self.table).rejects()
            )

    def append(self, transaction: Transaction) -> None:
        """Append facts and rejects, and log the pulls so that a stale pull cannot overwrite them later."""
        log_table = loaded_pulls_table(self.table)
        writes = [partial(self.write_rejects, transaction)]
        if self.count or not self.reports.isEmpty():
            writes.append(
                lambda: transaction.append(
                    log_table,
                    get_latest_versions(self.reports.select(*log_table.columns)),
                )
            )
        if self.count:
            writes.append(
                lambda: transaction.append(self.table, self.with_ids(transaction))
            )
        run_concurrently(transaction.spark, *writes)


def number_facts(
    table: Table,
    reports: DataFrame,
    cities: DataFrame | None,
    stage: StageFn,
    order: Sequence[str] = ("load_seq",),
) -> FactBatch:
    """Build a batch of valid facts with pull offsets assigned by ``order``. Only per-pull counts are read and sorted."""
    counts = reports.drop("cells").filter(F.col("n_facts") > 0)
    if cities is not None:
        counts = validate(counts, table).referring_to(cities, "id_ibge").accepted()
    offsets, count = with_offsets(counts, "offset", "n_facts", order)
    return FactBatch(table, reports, cities, stage(offsets), count)


def _prepare_fact_batch(
    transaction: Transaction,
    table: Table,
    reports: DataFrame,
    stage: StageFn,
    load_dimensions: DimensionLoader | None,
    check_cities: bool = True,
) -> FactBatch:
    """Compute fact offsets and load dimensions concurrently. Both finish before any fact is written."""
    cities = transaction.read(CITIES) if check_cities else None
    tasks = [
        partial(number_facts, table, reports, cities, stage),
        partial(transaction.last_id, table),
    ]
    if load_dimensions:
        tasks.append(
            partial(load_dimensions, transaction, explode_selected_cells(reports))
        )
    return run_concurrently(transaction.spark, *tasks)[0]


def append_facts(
    transaction: Transaction,
    reports: DataFrame,
    table: Table = FISCAL_FACTS,
    load_dimensions: DimensionLoader | None = None,
    check_cities: bool = True,
) -> None:
    """Append the valid facts of all pulls, assigning new ids in source order. Invalid facts go to the rejects table."""
    with staging(transaction.spark) as stage:
        _prepare_fact_batch(
            transaction, table, reports, stage, load_dimensions, check_cities
        ).append(transaction)


def get_newest_reports(
    snapshot: Snapshot, reports: DataFrame, table: Table, stage: StageFn
) -> DataFrame:
    """Return the latest pull per request in ``reports``, unless a later one was already loaded into the fact table."""
    log_table = loaded_pulls_table(table)
    incoming = get_latest_versions(reports.select(*log_table.columns))
    loaded = get_latest_versions(snapshot.locate(log_table, reports).rows, "loaded")
    newest = incoming.join(loaded, incoming.columns[:-1], "left").filter(
        "loaded IS NULL OR load_seq >= loaded"
    )
    return reports.join(stage(newest.select("load_seq")), "load_seq", "left_semi")


def replace_slices(
    transaction: Transaction,
    newest: DataFrame,
    table: Table = FISCAL_FACTS,
    load_dimensions: DimensionLoader | None = None,
    only: DataFrame | None = None,
) -> None:
    """Overwrite each (city, period) slice with the facts of its report from ``get_newest_reports``.

    The slices to overwrite are derived from the pulls rather than their facts, so an empty report
    clears its slice. Each report requires reading and rewriting one bucket of its period.
    If ``only`` is given, just those slices are rewritten; the other reports are still validated and logged.
    """
    pulls = newest.drop("cells")
    to_rewrite = (
        newest
        if only is None
        else newest.join(only.select(*SLICE_KEY), list(SLICE_KEY), "left_semi")
    )

    def overwrite_facts(batch: FactBatch) -> None:
        slice_keys = to_rewrite.select(*SLICE_KEY)
        affected_buckets = transaction.locate(table, slice_keys)
        retained = affected_buckets.rows.join(slice_keys, list(SLICE_KEY), "left_anti")
        transaction.replace(
            affected_buckets,
            retained.unionByName(batch.with_ids(transaction).select(*retained.columns)),
        )

    with staging(transaction.spark) as stage:
        batch = _prepare_fact_batch(
            transaction, table, to_rewrite, stage, load_dimensions
        )
        run_concurrently(
            transaction.spark,
            partial(overwrite_facts, batch),
            partial(replace(batch, reports=newest).write_rejects, transaction),
            lambda: log_versions(
                transaction, transaction.locate(loaded_pulls_table(table), pulls), pulls
            ),
        )


def _insert_missing_dimensions(transaction: Transaction, cells: DataFrame) -> None:
    facts = cells_to_facts(cells, "nome_conta", "ano", "periodo")
    insert_accounts_and_periods(
        transaction, validate_facts(facts, transaction.read(CITIES)).accepted()
    )


def replace_complementary_facts(
    transaction: Transaction,
    responses: DataFrame,
    selections: Sequence[Selection] = AUDITED_SELECTIONS,
) -> None:
    """Overwrite the revenue and other expense facts used by the audits with each report's latest pull.

    Both share the report's slice of the complementary fact table, so they must be loaded together.
    Missing accounts and periods are inserted; existing ones are not updated.
    """
    with staging(transaction.spark) as stage:
        prefiltered = bloom_prefilter(
            responses, get_latest_pulls(responses).select("load_seq")
        )
        reports = stage(reports_to_load(transaction, prefiltered, *selections))
        newest = get_newest_reports(transaction, reports, COMPLEMENTARY_FACTS, stage)
        replace_slices(
            transaction, newest, COMPLEMENTARY_FACTS, _insert_missing_dimensions
        )


def _select_latest_reports(
    snapshot: Snapshot, responses: DataFrame, selection: Selection
) -> DataFrame:
    """Return ``reports_to_load`` for the latest pull per request. Only selected cells are shuffled, not full bodies."""
    latest_pulls = get_latest_pulls(responses).select("load_seq").distinct()
    # Use an inner join because the optimizer would push a semi join below the cell selection.
    return reports_to_load(
        snapshot, bloom_prefilter(responses, latest_pulls), selection
    ).join(latest_pulls, "load_seq")


def append_complementary_facts(
    store: Store, responses: DataFrame, selection: Selection, latest_only: bool = False
) -> None:
    """Append the selected cells of all pulls and cities as complementary facts, upserting their accounts and periods.

    A restated report is appended alongside the original, so use ``replace_complementary_facts`` for audit inputs.
    With ``latest_only``, a pull is skipped if ``responses`` contains a later successful pull of the same report.
    """
    select_reports = _select_latest_reports if latest_only else reports_to_load
    with store.transaction() as transaction, staged(
        select_reports(transaction, responses, selection)
    ) as reports:
        append_facts(
            transaction,
            reports,
            COMPLEMENTARY_FACTS,
            upsert_accounts_and_periods,
            check_cities=False,
        )


def build_fiscal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unvalidated facts for liquidated education expenses from every successful pull.

    A report's total lines are used only if it has no detail lines. Accounts are keyed by a slug of
    their label, because the source reuses the same code for many different lines.
    """
    return cells_to_facts(
        extract_selected_cells(read_table(spark, data_dir, REPORT_RESPONSES))
    )


def append_fiscal_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the reports' valid facts to a copy of the fact table, and return them with their new ids."""
    store = working_copy(spark, data_dir)
    responses = read_table(spark, data_dir, REPORT_RESPONSES)
    with store.transaction() as transaction:
        last_stored_id = transaction.last_id(FISCAL_FACTS)
        with staged(
            reports_to_load(transaction, responses, EDUCATION_EXPENSES)
        ) as reports:
            append_facts(transaction, reports)
    return store.read(FISCAL_FACTS).filter(F.col("id_fato") > last_stored_id)


def build_revenue_facts(
    spark: SparkSession, data_dir: str, selection: Selection = FUNDING_REVENUE
) -> DataFrame:
    """Load the realised tax and education-fund revenue of every pull into a new store, and return those facts."""
    store = create_scratch_store(spark)
    append_complementary_facts(
        store, read_table(spark, data_dir, REPORT_RESPONSES), selection
    )
    return store.read(COMPLEMENTARY_FACTS, FACT_COLUMNS)


def build_other_expense_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the liquidated health, assistance and payroll expenses of each report's latest pull into a new store.

    Each fact keeps the annex of its source cell. Labels that also match education are excluded, since
    they belong to the fiscal facts and would be double-counted.
    """
    store = create_scratch_store(spark)
    responses = read_table(spark, data_dir, REPORT_RESPONSES)
    append_complementary_facts(store, responses, OTHER_EXPENSES, latest_only=True)
    return store.read(COMPLEMENTARY_FACTS, FACT_COLUMNS)
