"""Monitor the report feed: row counts at each load step, schema drift and label drift."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions.numbers import is_nonzero_number, is_number
from erario.functions.text import mentions, strip
from erario.operators.responses import (
    EDUCATION_EXPENSES,
    PULL_KEY,
    Selection,
    explode_items,
    explode_report_cells,
    is_successful,
)
from erario.sources.exports import read_table
from erario.tables import REPORT_RESPONSES

# A theta sketch of 2**14 hashes is exact up to that many distinct values, with a 0.8% standard error above that.
_SKETCH_LG_CONFIG_K = 14


def _sketch_merge_salt() -> Column:
    """Return a salt that distributes partial sketch merges, so that no single task has to merge every sketch."""
    return (F.spark_partition_id() % 512).alias("lane")


def compute_load_funnel(
    responses: DataFrame, selection: Selection = EDUCATION_EXPENSES
) -> DataFrame:
    """Count each pull's received, stage-matching and selected cells and resulting facts, and add its ``outcome``."""
    cells = explode_report_cells(responses, keep_all=True, kept=selection)
    counts = cells.groupBy(
        *PULL_KEY, "status", "sends_cod_conta", "sends_co_conta"
    ).agg(
        F.count("item_pos").alias("n_received"),
        F.count_if(mentions(F.col("coluna"), selection.stage)).alias("n_liquidated"),
        F.count_if("kept").alias("n_kept"),
        F.count_if(F.col("kept") & is_nonzero_number(F.col("valor"))).alias("n_facts"),
    )
    outcome = (
        F.when(~is_successful(), "http_error")
        .when(F.col("n_received") == 0, "no_data")
        .when(~F.col("sends_cod_conta") & ~F.col("sends_co_conta"), "no_code_column")
        .when(F.col("n_kept") == 0, "no_education_rows")
        .when(F.col("n_facts") == 0, "no_valid_amounts")
        .otherwise("loaded")
    )
    return counts.select(
        *PULL_KEY,
        "n_received",
        "n_liquidated",
        "n_kept",
        "n_facts",
        outcome.alias("outcome"),
    )


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count responses, items, and items missing a code, label or valid amount, per period and source code field."""
    code_field = (
        F.when(F.col("sends_cod_conta") & F.col("sends_co_conta"), "both")
        .when(F.col("sends_cod_conta"), "cod_conta")
        .when(F.col("sends_co_conta"), "co_conta")
        .otherwise("none")
    )
    return (
        explode_report_cells(responses)
        .groupBy("ano", "periodo", code_field.alias("code_field"))
        .agg(
            F.count_if(F.col("item_pos") == 0).alias("n_responses"),
            F.count("*").alias("n_items"),
            F.count_if(F.col("source_code").isNull()).alias("n_no_code"),
            F.count_if(F.col("conta").isNull()).alias("n_no_label"),
            F.count_if(~is_number(F.col("valor"))).alias("n_bad_amount"),
        )
    )


def estimate_cardinalities(responses: DataFrame) -> DataFrame:
    """Estimate distinct counts of cities, labels and city-label pairs per period, per year and overall.

    Sketches are built once per period, then unioned for the yearly and overall rollups. A theta
    sketch keeps the smallest hashes, so estimates are unaffected by row order or duplicates.
    """
    metrics = {
        "n_cities": ["id_ibge"],
        "n_labels": ["conta"],
        "n_city_labels": ["id_ibge", "conta"],
    }
    period_sketches = (
        explode_items(responses, ["conta"])
        .filter(F.col("conta").isNotNull())
        .groupBy("ano", "periodo", _sketch_merge_salt())
        .agg(
            F.count("*").alias("n_items"),
            *(
                F.theta_sketch_agg(F.xxhash64(*columns), _SKETCH_LG_CONFIG_K).alias(
                    name
                )
                for name, columns in metrics.items()
            ),
        )
    )
    scopes = F.array(
        F.concat_ws("-", "ano", "periodo"), F.col("ano").cast("string"), F.lit("all")
    )
    return (
        period_sketches.withColumn("scope", F.explode(scopes))
        .groupBy("scope")
        .agg(
            F.sum("n_items").alias("n_items"),
            *(
                F.theta_sketch_estimate(
                    F.theta_union_agg(name, _SKETCH_LG_CONFIG_K)
                ).alias(name)
                for name in metrics
            ),
        )
    )


def find_frequent_unmatched_labels(
    responses: DataFrame,
    selection: Selection = EDUCATION_EXPENSES,
    min_share: float = 0.01,
) -> DataFrame:
    """Find labels that account for at least ``min_share`` of the cells matching the budget stage but no keyword.

    Runs in one pass using a frequent-items sketch whose error is under a tenth of ``min_share``. The
    threshold is set 25% below ``min_share`` to avoid false negatives.
    """
    threshold = 0.75 * min_share
    label = F.col("conta")
    unmatched = explode_items(responses, ["conta", "coluna"]).filter(
        mentions(F.col("coluna"), selection.stage)
        & label.isNotNull()
        & ~mentions(label, *selection.keywords)
    )
    max_items_tracked = F.lit(int(40 / min_share))
    top_k = F.lit(int(2 / threshold))
    sketch = F.call_function(
        "approx_top_k_accumulate", F.lower(strip(label)), max_items_tracked
    )
    merged = F.call_function("approx_top_k_combine", F.col("sketch"), max_items_tracked)
    return (
        unmatched.groupBy(_sketch_merge_salt())
        .agg(sketch.alias("sketch"), F.count("*").alias("n_cells"))
        # Group by a constant, because an ungrouped approx_top_k_combine fails on empty partitions.
        .groupBy(F.lit(True))
        .agg(
            F.call_function("approx_top_k_estimate", merged, top_k).alias("top"),
            F.sum("n_cells").alias("n_total"),
        )
        .select(F.inline("top").alias("label", "n_items"), "n_total")
        .filter(F.col("n_items") >= threshold * F.col("n_total"))
    )


def load_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each pull's cell count after every load step, with the reason if it produced no facts."""
    return compute_load_funnel(read_table(spark, data_dir, REPORT_RESPONSES))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor which account-code field the source sends in each period, and how many cells are malformed."""
    return detect_schema_drift(read_table(spark, data_dir, REPORT_RESPONSES))


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the feed's distinct city and label counts, to track growth in coverage and label variants."""
    return estimate_cardinalities(read_table(spark, data_dir, REPORT_RESPONSES))


def approx_unmatched_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent liquidated expense labels that match no education keyword, to help review the keyword list."""
    return find_frequent_unmatched_labels(read_table(spark, data_dir, REPORT_RESPONSES))
