"""Remove the duplicates that repeated appends leave in a fact table."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.sources.exports import working_copy
from erario.sources.store import Store
from erario.tables import FISCAL_FACTS, Field, Table

FACTS_PER_TASK = 500_000


def distinct_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts that differ only by id, keeping the lowest id and adding the group size as ``n_copies``.

    Facts with different amounts are all kept, because different labels can share an account key.
    Most facts are unique, so map-side aggregation would hold a whole input split in memory
    for little gain. The facts are first repartitioned to a fixed target size to avoid this.
    """
    dedup_columns = [name for name in FISCAL_FACTS.columns if name != "id_fato"]
    lineage_columns = [
        name for name in facts.columns if name not in FISCAL_FACTS.columns
    ]
    n_partitions = max(
        facts.sparkSession.sparkContext.defaultParallelism,
        math.ceil(facts.count() / FACTS_PER_TASK),
    )
    repartitioned = facts.repartition(n_partitions, *dedup_columns)
    deduplicated = repartitioned.groupBy(*dedup_columns).agg(
        F.min("id_fato").alias("id_fato"),
        F.count("*").alias("n_copies"),
        *(F.min_by(name, "id_fato").alias(name) for name in lineage_columns),
    )
    return deduplicated.select(*facts.columns, "n_copies")


def deduplicate_facts(store: Store, table: Table = FISCAL_FACTS) -> DataFrame:
    """Overwrite a fact table with its deduplicated rows and return them with ``n_copies``."""
    # Store the counts as a lineage column, so readers of the declared columns don't see them.
    table_with_counts = replace(
        table, lineage=(*table.lineage, Field("n_copies", "bigint"))
    )
    with store.transaction() as transaction:
        transaction.overwrite(
            table_with_counts,
            distinct_facts(transaction.read(table, table.traced_columns)),
        )
    return store.read(table_with_counts, [*table.columns, "n_copies"])


def remove_repeated_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the fact table."""
    return deduplicate_facts(working_copy(spark, data_dir))
