"""Helpers for selecting texts from a document table and joining per-document results back to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.groups import join_group_summary

# Composite key that identifies a document even when ids are null or duplicated.
KEY = ("doc_id", "text_hash")


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _text_or_empty() -> Column:
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(_text_or_empty()).alias("text_hash"),
    ]


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select each row's key, its ``text`` (null becomes an empty string) and any extra columns."""
    return docs.select(*_key_columns(), _text_or_empty().alias("text"), *extra_columns)


def left_join_results(texts: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per key, to the keyed rows.

    Results grow with the corpus, and their compressed size is a poor estimate of their size in memory,
    so they are never broadcast.
    """
    return join_group_summary(texts, results.hint("merge"), KEY)


def attach_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results`` to ``docs``, nesting each row in a ``document`` struct to avoid column name collisions."""
    return left_join_results(
        docs.select(*_key_columns(), F.struct("*").alias("document")), results
    )


def replace_text(docs_with_results: DataFrame, text: Column) -> DataFrame:
    """Convert the output of ``attach_results`` back to documents, replacing their text."""
    return docs_with_results.select(
        F.col("document").withField("text", text).alias("document")
    ).select("document.*")


def anti_join_documents(
    docs: DataFrame, excluded: DataFrame, **extra_keys: Column
) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``excluded``. ``extra_keys`` adds columns to the join key."""
    key = F.struct(
        *_key_columns(), *(column.alias(name) for name, column in extra_keys.items())
    )
    keyed_docs = docs.select(key.alias("key"), F.struct("*").alias("document"))
    excluded_keys = (
        excluded.select(*KEY, *extra_keys).distinct().select(F.struct("*").alias("key"))
    )
    return keyed_docs.join(excluded_keys, "key", "left_anti").select("document.*")


def select_one_row_per_key(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return one row of ``docs`` for each key in ``keys``. The texts are shuffled only once."""
    deduplicated_docs = docs.select(
        F.struct(*_key_columns()).alias("key"), F.struct("*").alias("document")
    ).dropDuplicates(["key"])
    return deduplicated_docs.join(
        keys.select(F.struct(*KEY).alias("key")), "key", "left_semi"
    ).select("document.*")
