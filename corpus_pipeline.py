"""Pipeline from raw documents to training tokens: filter, deduplicate, decontaminate and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory containing the
``documents`` and ``benchmark`` tables. Every stage but the last preserves all columns of ``docs``.
See each stage's operator for how it handles nulls, duplicate rows and empty tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import bpe
from erario.llm.decontamination import drop_contaminated
from erario.llm.documents import read_corpus_table
from erario.llm.line_dedup import drop_repeated_lines
from erario.llm.near_dedup import drop_near_duplicates
from erario.llm.quality import drop_low_quality
from erario.llm.reports import default_tokenizer
from erario.llm.staging import keep, workspace


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, short and repetitive texts, and all documents from sources that mostly fail the quality rules."""
    return drop_low_quality(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate matching lines, drop documents with no lines left and recompute ``n_chars``."""
    deduped_df = drop_repeated_lines(docs, drop_emptied=True)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of near-duplicates: the document with the smallest id."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a 10-word n-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``doc_id``, token ``ids``, token count and the SHA-256 hash of the decoded text."""
    encoded_df = bpe.encode(
        docs, default_tokenizer(), columns=("ids", "n_tokens", "decoded")
    )
    return encoded_df.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop(
        "decoded"
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result in the shared staging directory."""
    docs = read_corpus_table(spark, sf_dir)
    *filter_stages, (final_stage_name, final_stage) = STAGES
    with workspace(spark) as materialise:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return keep(final_stage(spark, docs, sf_dir), final_stage_name)
