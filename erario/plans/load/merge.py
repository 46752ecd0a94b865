"""Reload reports incrementally, rewriting only those that have changed.

The API doesn't indicate which reports a city has restated, so a refresh pulls them all again, although nearly all
are unchanged. Replacing them would rewrite every bucket and assign every fact a new id. A merge first compares
each report with its stored facts, replaces only those that differ, and records the changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.functions.numbers import total
from erario.plans.load.facts import (
    CELL_FIELDS,
    SLICE_KEY,
    DimensionLoader,
    replace_slices,
    filter_valid_cells,
)
from erario.scratch import staged
from erario.sources.store import Snapshot, Transaction
from erario.tables import CITIES, FISCAL_FACTS, Table, change_history_table


def find_changed_slices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the (city, period) slices whose facts differ, with an ``outcome`` of new, restated or emptied.

    Facts are compared by value as multisets, ignoring ids and order. A corrected amount therefore counts in both
    ``n_removed`` and ``n_added``, and a report that was stored twice counts as changed. Identical facts net out in
    partial aggregation, and the shuffle key is the whole fact, so a frequently reloaded report doesn't cause skew.
    """
    fact_columns = (*SLICE_KEY, *CELL_FIELDS)
    net_count = F.col("surplus")
    signed = stored.select(*fact_columns, F.lit(-1).alias("sign")).unionByName(
        incoming.select(*fact_columns, F.lit(1).alias("sign"))
    )
    fact_diffs = signed.groupBy(*fact_columns).agg(
        F.sum("sign").alias("surplus"), F.count_if(F.col("sign") < 0).alias("n")
    )
    slice_diffs = fact_diffs.groupBy(*SLICE_KEY).agg(
        F.sum("n").alias("n_before"),
        F.sum(F.greatest(net_count, F.lit(0))).alias("n_added"),
        F.sum(F.greatest(-net_count, F.lit(0))).alias("n_removed"),
        total(net_count * F.col("valor")).alias("difference"),
    )
    n_after = F.col("n_before") + F.col("n_added") - F.col("n_removed")
    outcome = (
        F.when(F.col("n_before") == 0, "new")
        .when(n_after == 0, "emptied")
        .otherwise("restated")
    )
    return slice_diffs.filter("n_added + n_removed > 0").withColumn("outcome", outcome)


def find_pending_restatements(
    snapshot: Snapshot, newest: DataFrame, table: Table = FISCAL_FACTS
) -> DataFrame:
    """Return the slices that loading the result of ``get_newest_reports`` would change, with each pull's ``load_seq``.

    Only the buckets of these reports are read. Incoming facts that would be rejected are excluded from the comparison.
    """
    pulls = newest.groupBy(*SLICE_KEY).agg(F.max("load_seq").alias("load_seq"))
    slice_keys = newest.select(*SLICE_KEY)
    stored = snapshot.locate(table, slice_keys).rows.join(
        slice_keys, list(SLICE_KEY), "left_semi"
    )
    accepted = newest.join(snapshot.read(CITIES, ["id_ibge"]), "id_ibge", "left_semi")
    return find_changed_slices(
        stored, accepted.select(*SLICE_KEY, F.inline(filter_valid_cells()))
    ).join(pulls, list(SLICE_KEY))


def merge_slices(
    transaction: Transaction,
    newest: DataFrame,
    table: Table = FISCAL_FACTS,
    load_dimensions: DimensionLoader | None = None,
) -> None:
    """Like ``replace_slices``, but preserve the files, ids and lineage of facts in unchanged reports.

    Each changed report gets a row in the table's ``change_history_table``, in the same commit as its facts.
    """
    with staged(find_pending_restatements(transaction, newest, table)) as changes:
        replace_slices(transaction, newest, table, load_dimensions, only=changes)
        if not changes.isEmpty():
            transaction.append(
                change_history_table(table),
                changes.withColumn("version", F.lit(transaction.version + 1)),
            )
