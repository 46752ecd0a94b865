"""Detect problems with label-derived account keys: collisions, and duplicates caused by reworded labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.text import slug, strip
from erario.operators.components import connected_components
from erario.operators.edit_distance import find_closest_matches
from erario.operators.groups import with_group_aggregates, with_membership_flag
from erario.operators.responses import explode_items, explode_report_cells
from erario.scratch import checkpoint
from erario.sources.exports import read_table, read_tables
from erario.tables import ACCOUNTS, REPORT_RESPONSES

_MAX_KEY_LENGTH = ACCOUNTS.field("cod_conta").max_length


def _extract_labels(responses: DataFrame) -> DataFrame:
    items = explode_items(responses, ["conta"]).filter(F.col("conta").isNotNull())
    return items.select("id_ibge", strip(F.col("conta")).alias("label"))


def find_label_collisions(responses: DataFrame) -> DataFrame:
    """Return labels that share an account key with another label, with their item and city counts."""
    label_counts = (
        _extract_labels(responses)
        .groupBy("label")
        .agg(
            F.count("*").alias("n_items"), F.count_distinct("id_ibge").alias("n_cities")
        )
    )
    with_slugs = checkpoint(label_counts.withColumn("slug", slug(F.col("label"))))
    collisions = with_group_aggregates(
        with_slugs, ["slug"], F.count("*").alias("n_labels")
    ).filter(F.col("n_labels") > 1)
    return collisions.select("slug", "label", "n_labels", "n_items", "n_cities")


def find_respelled_accounts(
    responses: DataFrame, accounts: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return feed keys missing from ``accounts``, each with the closest stored key within ``max_distance``, if any."""
    label_counts = _extract_labels(responses).groupBy("label").count()
    feed_keys = label_counts.groupBy(slug(F.col("label")).alias("slug")).agg(
        F.sum("count").alias("n_items")
    )
    stored_keys = accounts.select("cod_conta")
    new_keys = checkpoint(
        with_membership_flag(feed_keys, "stored", stored_keys.toDF("slug"))
        .filter("NOT stored")
        .drop("stored")
    )
    valid_new_keys = new_keys.filter(F.length("slug").between(1, _MAX_KEY_LENGTH))
    candidates = stored_keys.filter(
        F.length("cod_conta") <= _MAX_KEY_LENGTH + max_distance
    ).toDF("match_code")
    return valid_new_keys.join(
        find_closest_matches(valid_new_keys.select("slug"), candidates, max_distance),
        "slug",
        "left",
    )


def build_account_families(responses: DataFrame) -> DataFrame:
    """Assign each account key a ``family``: the smallest key connected to it through shared source codes.

    Total-line codes are excluded because they appear with unrelated labels. Every other code links
    its keys to the smallest of them, which needs one edge per key rather than one per pair.
    """
    label_code_pairs = checkpoint(
        explode_report_cells(responses).select("conta", "source_code").distinct()
    )
    links = label_code_pairs.select(
        slug(strip(F.col("conta"))).alias("slug"), F.lower("source_code").alias("code")
    ).filter(
        (F.col("slug") != "")
        & ~F.col("code").isin("", *(code.lower() for code in budget.TOTAL_CODES))
    )
    edges = checkpoint(
        with_group_aggregates(links.distinct(), ["code"], F.min("slug").alias("anchor"))
    )
    components = connected_components(edges.select("slug", "anchor")).withColumnRenamed(
        "node", "slug"
    )
    members = checkpoint(
        edges.groupBy("slug")
        .agg(F.count_if(F.col("slug") == F.col("anchor")).alias("codes_anchored"))
        .join(components, "slug", "left")
        .select(
            "slug", F.coalesce("component", "slug").alias("family"), "codes_anchored"
        )
    )
    family_counts = (
        F.count("*").alias("n_slugs"),
        F.sum("codes_anchored").alias("n_codes"),
    )
    return with_group_aggregates(members, ["family"], *family_counts).drop(
        "codes_anchored"
    )


def slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find different labels that map to the same account key, such as "1.1 - Creche" and "11 - Creche"."""
    return find_label_collisions(read_table(spark, data_dir, REPORT_RESPONSES))


def match_reworded_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match respelled keys to stored accounts, so that their legal flags aren't lost."""
    return find_respelled_accounts(
        *read_tables(spark, data_dir, REPORT_RESPONSES, ACCOUNTS)
    )


def account_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track accounts across rewording and renumbering by grouping keys linked through source codes."""
    return build_account_families(read_table(spark, data_dir, REPORT_RESPONSES))
