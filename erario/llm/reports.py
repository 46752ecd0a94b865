"""Built-in reports. Each applies one operator to a table in a data directory and summarizes the output per row."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm import bpe
from erario.llm.decontamination import find_leaked_passages
from erario.llm.documents import (
    KEY,
    left_join_results,
    read_corpus_table,
    select_keyed_texts,
)
from erario.llm.fill_in_middle import fill_in_middle, restore_original_text
from erario.llm.identifiers import KINDS
from erario.llm.katz import train_and_score
from erario.llm.license_scan import find_licenses, most_specific_labels
from erario.llm.license_templates import BASE_PHRASES, TEMPLATES
from erario.llm.line_dedup import kept_lines, line_count, removed_lines, remove_lines
from erario.llm.near_dedup import find_near_duplicate_groups
from erario.llm.personal_data import find_personal_data
from erario.llm.quality import evaluate_documents
from erario.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from erario.llm.spans import merge_spans, total_length
from erario.llm.substring_dedup import duplicate_spans, remove_spans
from erario.llm.vector_codes import compress_vectors
from erario.llm.warc import parse_page_id, read_warc, write_warc
from erario.llm.words import ALPHANUMERIC_WORD_PATTERN, extract_words
from erario.operators.groups import with_group_aggregates, join_group_summary
from erario.scratch import new_scratch_path


def default_tokenizer() -> str:
    """Return the path of the byte-level BPE tokenizer in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _size(values: Column | str) -> Column:
    return F.zeroifnull(F.array_size(values)).cast("long")


def _format_distinct_values(values: Column) -> Column:
    return F.concat_ws(",", F.sort_array(F.array_distinct(values)))


def _format_spans(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])
        ),
    )


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text without exact or near duplicates of earlier lines, and which lines were removed."""
    docs = read_corpus_table(spark, data_dir)
    joined_df = left_join_results(
        select_keyed_texts(docs), kept_lines(docs)
    ).withColumn("n_lines", line_count("text"))
    return joined_df.withColumn(
        "removed_lines", removed_lines(F.col("n_lines"))
    ).select(
        "doc_id",
        F.when(F.col("text") == "", 0)
        .otherwise(F.col("n_lines"))
        .cast("long")
        .alias("n_lines"),
        _size("removed_lines").alias("n_removed"),
        F.concat_ws(",", F.col("removed_lines").cast("array<string>")).alias("removed"),
        remove_lines(F.col("text"), F.col("removed_lines")).alias("text"),
    )


def substring_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from an earlier document, and hash the rest."""
    docs = read_corpus_table(spark, data_dir)
    joined_df = left_join_results(select_keyed_texts(docs), duplicate_spans(docs))
    remaining_words = extract_words(remove_spans(F.col("text"), F.col("spans")))
    return joined_df.select(
        "doc_id",
        remaining_words.alias("kept"),
        total_length("spans").alias("n_removed"),
    ).select(
        "doc_id",
        (_size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def language_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Katz trigram model trained on an 80% split, and with a unigram baseline."""
    docs = read_corpus_table(spark, data_dir)
    is_held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    ).eqNullSafe(1)
    scores_df, summary = train_and_score(docs, ~is_held_out, order=3)
    return scores_df.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(summary.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        F.pow(10.0, -F.col("score") / F.col("n_tokens")).alias("perplexity"),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's benchmark overlap in words and matched items. Items with a null ID are not listed."""
    docs = read_corpus_table(spark, data_dir)
    matches_df = find_leaked_passages(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    overlap_df = matches_df.groupBy(*KEY).agg(
        F.collect_set(
            F.struct("start", (F.col("start") + F.col("length")).alias("stop"))
        ).alias("spans"),
        F.collect_set(F.col("item_id").cast("string")).alias("items"),
        F.max("longest_match").alias("longest_match"),
    )
    overlap_df = overlap_df.withColumn(
        "n_hit", total_length(merge_spans(F.col("spans")))
    )
    n_words = (
        F.regexp_count("text", F.lit(ALPHANUMERIC_WORD_PATTERN))
        .cast("long")
        .alias("n_words")
    )
    return join_group_summary(
        select_keyed_texts(docs).select(*KEY, n_words), overlap_df, KEY
    ).select(
        "doc_id",
        "n_words",
        F.zeroifnull("n_hit").alias("n_hit"),
        _size("items").alias("n_items"),
        F.sha2(_format_distinct_values(F.col("items")), 256).alias("items_sha256"),
        F.isnotnull("n_hit").alias("contaminated"),
        F.zeroifnull("longest_match").alias("longest_match"),
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with counts and a digest of the known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(_size(filter_by_kind(kind)).alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(_format_spans(filter_by_kind(*PATTERNS)), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        _size(filter_by_kind(RANDOM_KIND)).alias("n_random"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in a new folder under ``spark.checkpoint.dir``, and list the records that are read back."""
    archive_dir = new_scratch_path(spark, "archives")
    write_warc(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return read_warc(spark, archive_dir).select(
        parse_page_id("record_id").alias("page_id"),
        "payload_bytes",
        F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type",
        parse_page_id("refers_to").alias("refers_to"),
    )


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash fingerprint and the smallest ID in its near-duplicate group."""
    fingerprint = F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint")
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir)).select(
        "doc_id", fingerprint, "component_id"
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base phrase positions, license labels and highest match similarity.

    ``labels`` always includes the base phrase labels. Filter on ``licenses``, which has only the most specific ones.
    """
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    licenses_df = find_licenses(read_corpus_table(spark, data_dir))
    base_matches = F.filter(
        "matches", lambda match: match["template"].isin(base_template_ids)
    )
    return licenses_df.withColumns(
        {"base": base_matches, "specific": most_specific_labels(F.col("matches"))}
    ).select(
        "doc_id",
        "n_words",
        _size("base").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        _format_distinct_values(F.col("base.label")).alias("base_labels"),
        _format_distinct_values(F.concat("base.label", "specific")).alias("labels"),
        F.zeroifnull(F.array_max("matches.similarity")).alias("score"),
        _format_distinct_values(F.col("specific")).alias("licenses"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, and report its token count and digests of the token IDs and decoded text."""
    columns = "n_tokens", "packed_ids", "decoded"
    encoded_df = bpe.encode(
        read_corpus_table(spark, data_dir), default_tokenizer(), columns=columns
    )
    digests = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return encoded_df.select("doc_id", "n_tokens", *digests)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality signals, its host's smoothed failure rate, and whether it is kept."""
    signal_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated_df = evaluate_documents(read_corpus_table(spark, data_dir))
    return evaluated_df.select(
        "doc_id",
        *signal_cols,
        "base_failed",
        "kept",
        "host_failure_rate",
        "host_rejected",
    )


def infilling_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's fill-in-the-middle split points and digests of the transformed and restored text."""
    return fill_in_middle(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        F.col("n_tokens").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_original_text(F.col("text"), F.col("form")), 256).alias(
            "restored_sha256"
        ),
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each embedding's code and squared error, the total error for its label, and a digest of the codebooks."""
    compressed = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), carry=["label"]
    )
    serialized_codebooks = ",".join(map(str, compressed.codebooks.ravel().tolist()))
    return with_group_aggregates(
        compressed.rows, ["label"], F.try_sum("error").alias("label_error")
    ).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(serialized_codebooks.encode()).hexdigest()).alias(
            "codebooks_sha256"
        ),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII as ``kind:start:end``, with counts and a digest of the known-pattern matches."""
    pii_df = find_personal_data(read_corpus_table(spark, data_dir))

    def count_seed_spans(kind: str) -> Column:
        return _size(F.filter("seeds", lambda span: span["kind"] == kind)).alias(
            f"n_{kind}"
        )

    return pii_df.withColumn(
        "seeds", F.filter("spans", lambda span: ~span["discovered"])
    ).select(
        "doc_id",
        *map(count_seed_spans, KINDS),
        F.sha2(_format_spans(F.col("seeds")), 256).alias("base_sha256"),
        _format_spans(F.col("spans")).alias("spans"),
        (_size("spans") - _size("seeds")).alias("n_discovered"),
    )
