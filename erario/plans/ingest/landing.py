"""Read and audit files in the landing zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.groups import deduplicate_wide_rows
from erario.operators.responses import (
    PULL_KEY,
    explode_items,
    item_count,
    is_successful,
)
from erario.scratch import checkpoint, new_scratch_path
from erario.sources import json_lines, sheets
from erario.sources.exports import create_scratch_store, read_table
from erario.sources.json_lines import REGISTRY_FEED, REPORT_FEED
from erario.sources.store import Store
from erario.tables import (
    INDICATOR_LINES,
    LANDED_LINES,
    QUARANTINE,
    REGISTRY_ITEM_FIELDS,
    REPORT_ITEM_FIELDS,
)

_LINE_KINDS = (
    "blank",
    "corrupt",
    "incomplete",
    "repeated",
    "failed",
    "empty",
    "usable",
)


def deduplicate_responses(parsed: DataFrame) -> DataFrame:
    """Deduplicate valid lines by ``feed`` and ``load_seq``, keeping the first delivery of each response."""
    return deduplicate_wide_rows(
        json_lines.filter_valid_lines(parsed), ["feed", "load_seq"], ["line_id"]
    )


def read_responses(
    spark: SparkSession, landing: str, feed: str, item_fields: tuple[str, ...]
) -> DataFrame:
    """Read the responses in a feed's files, skipping invalid lines and keeping duplicate deliveries."""
    return json_lines.filter_valid_lines(
        json_lines.parse_lines(json_lines.read_lines(spark, landing, feed), item_fields)
    )


def read_report_cells(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per cell of the successful reports in a landing directory, preserving the raw text."""
    responses = read_responses(spark, landing, REPORT_FEED, REPORT_ITEM_FIELDS)
    return explode_items(responses, REPORT_ITEM_FIELDS).select(
        *PULL_KEY, "item_pos", *REPORT_ITEM_FIELDS
    )


def read_registry_entries(spark: SparkSession, landing: str) -> DataFrame:
    """Return one row per government entity on the successful registry pages in a landing directory."""
    responses = read_responses(spark, landing, REGISTRY_FEED, REGISTRY_ITEM_FIELDS)
    return explode_items(responses, REGISTRY_ITEM_FIELDS).select(
        "load_seq", "item_pos", *REGISTRY_ITEM_FIELDS
    )


def audit_lines(store: Store, lines: DataFrame) -> DataFrame:
    """Count each file's lines by category, and append corrupt and incomplete lines to the quarantine table."""
    parsed = json_lines.drop_valid_raw_text(json_lines.parse_lines(lines))
    parsed = checkpoint(parsed.withColumn("n_items", item_count()).drop("body"))
    with store.transaction() as transaction:
        transaction.append(
            QUARANTINE,
            json_lines.quarantined(parsed).filter(F.col("reason") != "blank"),
        )

    file_key = ["feed", "file_name"]
    line_counts = parsed.groupBy(*file_key).agg(
        F.count("*").alias("n_lines"),
        F.count_if(F.col("problem").isNull()).alias("n_valid"),
        *(
            F.count_if(F.col("problem") == kind).alias(f"n_{kind}")
            for kind in ("blank", "corrupt", "incomplete")
        ),
    )
    response_counts = (
        deduplicate_responses(parsed)
        .groupBy(*file_key)
        .agg(
            F.count("*").alias("n_first"),
            F.count_if(~is_successful()).alias("n_failed"),
            F.count_if(is_successful() & (F.col("n_items") == 0)).alias("n_empty"),
            F.count_if(is_successful() & (F.col("n_items") > 0)).alias("n_usable"),
            F.sum(F.when(is_successful(), F.col("n_items"))).alias("n_items"),
        )
    )
    return (
        line_counts.join(response_counts, file_key, "left")
        .fillna(0)
        .withColumn("n_repeated", F.col("n_valid") - F.col("n_first"))
        .select(*file_key, "n_lines", *(f"n_{kind}" for kind in _LINE_KINDS), "n_items")
    )


def _prepare_landing_dir(spark: SparkSession, data_dir: str, feed: str) -> str:
    landing = new_scratch_path(spark, "landing")
    json_lines.write_feed_lines(
        read_table(spark, data_dir, LANDED_LINES), landing, feed
    )
    return landing


def read_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw report lines to landing files and flatten them to one row per report cell."""
    return read_report_cells(spark, _prepare_landing_dir(spark, data_dir, REPORT_FEED))


def read_entity_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw registry lines to landing files and flatten them to one row per government entity."""
    return read_registry_entries(
        spark, _prepare_landing_dir(spark, data_dir, REGISTRY_FEED)
    )


def audit_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify and count every line of every landed file to detect silent data loss.

    Each line gets the first matching category: blank, corrupt, incomplete, duplicate delivery, failed
    request, empty response or usable. ``n_items`` counts the items in usable lines.
    """
    return audit_lines(
        create_scratch_store(spark), read_table(spark, data_dir, LANDED_LINES)
    )


def read_indicator_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the indicator sheets into one row per line and measure, quarantining skipped lines."""
    parsed = sheets.parse_sheets(read_table(spark, data_dir, INDICATOR_LINES))
    with create_scratch_store(spark).transaction() as transaction:
        transaction.append(QUARANTINE, sheets.quarantined(parsed))
    return sheets.measurements(parsed)
