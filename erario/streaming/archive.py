"""Deduplicated archive of landed responses that tolerates repeated and out-of-order delivery."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.responses import item_count
from erario.plans.ingest.landing import deduplicate_responses
from erario.scratch import checkpoint, staged
from erario.sources import json_lines
from erario.sources.exports import create_scratch_store
from erario.sources.store import Store, Transaction
from erario.streaming.batches import replay_table, run_stream_to_store
from erario.tables import (
    LANDED_LINES,
    QUARANTINE,
    REGISTRY_ITEM_FIELDS,
    REPORT_ITEM_FIELDS,
    Field,
    Table,
    body_type_ddl,
)

_RESPONSE_KEY = ["feed", "load_seq"]
_ITEM_FIELDS = REPORT_ITEM_FIELDS + REGISTRY_ITEM_FIELDS

DELIVERIES = Table(
    "deliveries",
    (Field("feed", "string"), Field("load_seq", "bigint"), Field("line_id", "bigint")),
)

RESPONSE_ARCHIVE = Table(
    "response_archive",
    (
        Field("feed", "string"),
        Field("line_id", "bigint"),
        *(Field(name, dtype) for name, dtype in json_lines.ENVELOPE_FIELDS.items()),
        Field("n_items", "bigint"),
        Field("body", body_type_ddl(_ITEM_FIELDS)),
        Field("arrival", "bigint"),
    ),
    key=tuple(_RESPONSE_KEY),
    partition_by="arrival",
)


def _archive_batch(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert a micro-batch's responses into the archive, writing them to a new partition.

    Only archive files that overlap the batch's ``load_seq`` range are read. An existing partition
    is rewritten only if the batch contains one of its responses with a lower ``line_id``.
    """
    with staged(
        json_lines.drop_valid_raw_text(json_lines.parse_lines(lines, _ITEM_FIELDS))
    ) as parsed:
        transaction.append(QUARANTINE, json_lines.quarantined(parsed))
        transaction.append(DELIVERIES, json_lines.filter_valid_lines(parsed))
        archived = transaction.read(RESPONSE_ARCHIVE)
        min_seq, max_seq = (
            json_lines.filter_valid_lines(parsed)
            .agg(F.min("load_seq"), F.max("load_seq"))
            .first()
        )
        overlapping = archived.filter(F.col("load_seq").between(min_seq, max_seq))
        existing_keys = overlapping.select(
            *_RESPONSE_KEY, F.col("line_id").alias("archived_line"), "arrival"
        )
        upsert_keys = checkpoint(
            deduplicate_responses(parsed.drop("body"))
            .join(existing_keys, _RESPONSE_KEY, "left")
            .filter(
                F.col("archived_line").isNull()
                | (F.col("line_id") < F.col("archived_line"))
            )
            .select(*_RESPONSE_KEY, "line_id", "arrival")
        )
        stale_partitions = transaction.partitions_among(RESPONSE_ARCHIVE, upsert_keys)
        retained = archived.filter(F.col("arrival").isin(stale_partitions)).join(
            upsert_keys, _RESPONSE_KEY, "left_anti"
        )
        upserts = parsed.join(upsert_keys, "line_id", "left_semi").withColumns(
            {"n_items": item_count(), "arrival": F.lit(transaction.version + 1)}
        )
        transaction.replace_partitions(
            RESPONSE_ARCHIVE,
            stale_partitions,
            retained.unionByName(upserts.select(*RESPONSE_ARCHIVE.columns)),
        )


def archive_lines(store: Store, lines: DataFrame) -> None:
    """Archive the responses in newly landed lines, log every delivery, and quarantine invalid lines."""
    run_stream_to_store(lines, store, RESPONSE_ARCHIVE.name, _archive_batch)


def stream_landed_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed lines into a new archive and return each response with its delivery count."""
    store = create_scratch_store(spark)
    replay_table(spark, data_dir, LANDED_LINES, partial(archive_lines, store))
    snapshot = store.snapshot()
    delivery_counts = (
        snapshot.read(DELIVERIES)
        .groupBy(*_RESPONSE_KEY)
        .agg(F.count("*").alias("n_deliveries"))
    )
    return snapshot.read(
        RESPONSE_ARCHIVE, [*_RESPONSE_KEY, "line_id", "id_ibge", "status", "n_items"]
    ).join(delivery_counts, _RESPONSE_KEY)
