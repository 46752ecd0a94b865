"""Rule-based quality filtering of documents and their source hosts.

A document is dropped if it is too short or too repetitive. Those two failures and three less severe
ones also count against its host. A host's failure rate is shrunk toward the corpus-wide rate using a
beta prior fitted to all hosts, so a few bad pages don't get a small site rejected. If the shrunk rate is
still too high, all the host's documents are dropped.

Only built-in Spark functions are used, and every signal is computed within the document's own row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.functions.arrays import let
from erario.llm.documents import KEY, select_keyed_texts, anti_join_documents
from erario.llm.staging import keep
from erario.llm.words import WORD_PATTERN, extract_words
from erario.operators.groups import join_group_summary

_SYMBOL_PATTERN = r"[#*$%&|<>]"

HostColumn = Column | str | None


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first three filter individual documents; all of them apply when evaluating hosts."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_lengths: tuple[float, float] = (2.0, 15.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether a document's signals show it is too short or too repetitive."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return whether a document's signals violate any rule."""
        n_words = F.col("n_words")
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(
                *(length * n_words for length in self.mean_word_lengths)
            )
        )


class BetaPrior(NamedTuple):
    """Beta prior on host failure rates: the expected rate of an unseen host and its weight as a document pseudo-count."""

    mean: float
    strength: float

    def shrunk(self, n_failed: Column, n_docs: Column) -> Column:
        """Return a host's posterior mean rate: the observed rate at zero strength, the prior mean at infinite strength."""
        if self.strength == math.inf:
            return F.lit(self.mean)
        return (n_failed + self.mean * self.strength) / (n_docs + self.strength)


def _count_words_in_repeated_windows(words: Column, window: int) -> Column:
    """Count the words covered by a window (n-gram) that occurs more than once. Windows are compared by 64-bit hash."""

    def hash_windows(word_hashes: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(word_hashes) - window)
        return F.transform(
            starts,
            lambda start: F.xxhash64(*(word_hashes[start + k] for k in range(window))),
        )

    def find_repeated_starts(sorted_windows: Column) -> Column:
        def is_duplicate(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_windows, index - 1)["hash"],
                F.get(sorted_windows, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, index: F.least(
                start - F.get(starts, index - 1), F.lit(window)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(hashes: Column) -> Column:
        sorted_windows = F.sort_array(
            F.transform(
                hashes, lambda h, start: F.struct(h.alias("hash"), start.alias("start"))
            )
        )
        all_distinct = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(all_distinct, 0).otherwise(
            let(let(sorted_windows, find_repeated_starts), count_covered_words)
        )

    window_hashes = let(F.transform(words, lambda word: F.xxhash64(word)), hash_windows)
    return F.when(F.size(words) <= window, 0).otherwise(
        let(window_hashes, count_repeated_words)
    )


def _resolve_host_column(docs: DataFrame, host: HostColumn) -> Column:
    if host is None:
        host = "source" if "source" in docs.columns else F.lit(None)
    return (F.col(host) if isinstance(host, str) else host).cast("string")


def quality_signals(
    docs: DataFrame, host: HostColumn = None, repeat_window: int = 8
) -> DataFrame:
    """Return each row's key, ``host`` and the counts used by the quality rules. Lines without words aren't counted."""
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
    texts = select_keyed_texts(docs, _resolve_host_column(docs, host).alias("host"))
    tokenized = texts.withColumns({"words": extract_words("text"), "lines": lines})
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(_SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeated_windows(
            F.col("words"), repeat_window
        ),
    }
    return tokenized.select(
        *KEY,
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta prior to the hosts' ``n_docs`` and ``n_failed`` by the method of moments (Kleinman, 1973).

    The lower the overdispersion across hosts, the stronger the prior. Its strength is infinite if there is no
    overdispersion or it can't be estimated, and zero if every host either always or never fails.
    """
    host_size = F.col("n_docs").cast("double")
    host_failures = F.col("n_failed").cast("double")
    sums = (
        F.sum(term)
        for term in (
            host_size,
            host_failures,
            host_size * host_size,
            host_failures * host_failures / host_size,
        )
    )
    n_hosts, n_docs, n_failed, sum_squared_sizes, weighted_sum_squares = (
        host_counts.agg(F.count("*"), *sums).first()
    )
    if not n_hosts:
        return BetaPrior(0.0, math.inf)
    mean = n_failed / n_docs
    excess_dispersion = (
        weighted_sum_squares - n_failed * mean - mean * (1 - mean) * (n_hosts - 1)
    )
    max_excess_dispersion = (
        mean * (1 - mean) * (n_docs - sum_squared_sizes / n_docs - (n_hosts - 1))
    )
    if excess_dispersion <= 0 or max_excess_dispersion <= 0:
        return BetaPrior(mean, math.inf)
    return BetaPrior(mean, max(max_excess_dispersion / excess_dispersion - 1, 0.0))


def evaluate_hosts(
    signals: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per ``host`` with its counts, shrunk ``host_failure_rate`` and ``host_rejected`` flag."""
    aggregations = F.count("*").alias("n_docs"), F.count_if(rules.any_failed()).alias(
        "n_failed"
    )
    host_counts = keep(
        signals.filter(F.isnotnull("host")).groupBy("host").agg(*aggregations), "hosts"
    )
    failure_rate = fit_prior(host_counts).shrunk(F.col("n_failed"), F.col("n_docs"))
    return host_counts.withColumns(
        {
            "host_failure_rate": failure_rate,
            "host_rejected": failure_rate > rules.max_host_failure_rate,
        }
    )


def evaluate_documents(
    docs: DataFrame, host: HostColumn = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's signals, ``base_failed``, ``host_failure_rate``, ``host_rejected`` and whether it is ``kept``.

    ``host`` is a column or an expression, such as ``parse_url(url, 'HOST')``, and defaults to ``source``.
    A document with a null host, or in a table without ``source``, is evaluated on its own signals only. Null and empty
    texts fail as too short. Each duplicate row counts toward its host, and a rate exactly at the threshold passes.
    """
    signals = keep(quality_signals(docs, host, rules.repeat_window), "quality-signals")
    host_results = evaluate_hosts(signals, rules).select(
        "host", "host_failure_rate", "host_rejected"
    )
    joined = join_group_summary(signals, host_results, ["host"]).fillna(
        {"host_rejected": False}
    )
    base_failed = rules.base_failed()
    return joined.withColumns(
        {"base_failed": base_failed, "kept": ~(base_failed | F.col("host_rejected"))}
    )


def drop_low_quality(
    docs: DataFrame, host: HostColumn = None, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that ``evaluate_documents`` marks as ``kept``."""
    return anti_join_documents(
        docs,
        evaluate_documents(docs, host, rules).filter(~F.col("kept")),
        host=_resolve_host_column(docs, host),
    )
