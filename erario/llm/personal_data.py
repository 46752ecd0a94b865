"""Personal data (PII) detection by bootstrapping from identifiers with a known format (based on Agichtein and
Gravano, "Snowball", 2000).

Well-formed e-mail addresses, IP addresses, card and phone numbers are the seeds. Any other token that could
be an identifier is a candidate. The words around each mention form its lexical patterns, and Spark scores
the pattern-instance graph iteratively. A pattern is trusted for a kind if nearly all the distinct
instances that it matches are of that kind. A candidate matched by a trusted pattern is labelled with that kind and
supports further patterns in the next iteration. For example, "call us at" can find numbers without a country code.

An instance counts once per pattern, however often it occurs. Only positions, hashes and context words
are stored or shuffled, not the identifiers' text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_chunks
from erario.llm.documents import (
    KEY,
    left_join_results,
    select_keyed_texts,
    attach_results,
    replace_text,
)
from erario.llm.identifiers import KINDS, find_known_identifiers
from erario.llm.staging import keep, workspace
from erario.operators.groups import join_group_summary

# Every seed and every candidate contains one of these characters.
_DIGIT_OR_AT_PATTERN = "[0-9@]"
# A candidate is a grouped number such as (12) 345-678, or a word containing a digit or an @.
_DIGITS = r"[0-9]++(?![\w@]|[.+-][A-Za-z_@])"
_CANDIDATE = re.compile(
    rf"(?<![\w@.+-])(?:[+(]?{_DIGITS}(?:(?:\)\x20?|\x20\(|[\x20./-]){_DIGITS})*"
    r"|(?=[A-Za-z_.+-]*+[0-9@])[\w@]++(?:[.+-][\w@]++)*)",
    re.ASCII,
)
_CONTEXT_TOKEN = re.compile(r"[\w@]++(?:[.+-][\w@]++)*|[^\w\s]")
_CONTEXT_CHARACTERS = 64
_MASK = "#"

_MENTION_FIELDS = (
    "kind: string, start: long, stop: long, instance: long, patterns: array<string>"
)


@dataclass(frozen=True)
class BootstrapConfig:
    """Thresholds for accepting patterns and instances during bootstrapping.

    A pattern's confidence is the lower bound of the Wilson interval, at z-score ``z``, for the proportion of its
    instances that are of one kind, so a few chance matches are never enough. It is trusted at ``min_confidence`` or
    above. A discovered instance is at most ``iterations`` patterns away from a seed, which limits semantic drift.
    """

    iterations: int = 3
    min_confidence: float = 0.6
    z: float = 2.0
    min_length: int = 6

    def __post_init__(self):
        if self.iterations < 1 or not 0.5 < self.min_confidence < 1 or self.z <= 0:
            raise ValueError(
                "bootstrapping needs an iteration, a confidence between 0.5 and 1, and a positive z"
            )

    def confidence(self, support: Column, n_instances: Column) -> Column:
        """Return the Wilson lower bound for the proportion ``support / n_instances``."""
        margin = self.z * F.sqrt(
            support * (n_instances - support) / n_instances + self.z**2 / 4
        )
        return (support + self.z**2 / 2 - margin) / (n_instances + self.z**2)


class Lexicon(NamedTuple):
    """Bootstrapping output: each trusted ``pattern`` and discovered ``instance``, with its kind and confidence."""

    patterns: DataFrame
    instances: DataFrame

    def save(self, folder: str) -> None:
        """Write both tables to a new folder.

        Restrict access to it as you would to the corpus: the hash of a short number is easy to brute-force.
        """
        for name, table in self._asdict().items():
            table.write.parquet(f"{folder}/{name}")

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Lexicon:
        """Load a lexicon written by ``save``."""
        return cls(*(spark.read.parquet(f"{folder}/{name}") for name in cls._fields))


def _tokenize_context(text: str) -> list[str]:
    return [
        _MASK if re.search(_DIGIT_OR_AT_PATTERN, token) else token
        for token in _CONTEXT_TOKEN.findall(text.lower())
    ]


def _build_mention(text: str, kind: str | None, start: int, stop: int) -> dict:
    """Build a mention record with its instance hash and context patterns.

    A number maps to the same instance regardless of digit grouping. Patterns don't cross line boundaries.
    """
    value = text[start:stop].lower()
    slot, value = (
        ("<word>", value)
        if re.search("[a-z@]", value)
        else ("<number>", re.sub("[^0-9]", "", value))
    )
    before = _tokenize_context(
        text[max(start - _CONTEXT_CHARACTERS, 0) : start].rpartition("\n")[2]
    )
    after = _tokenize_context(
        text[stop : stop + _CONTEXT_CHARACTERS].partition("\n")[0]
    )
    windows = (
        (before[-3:], []),
        (before[-2:], []),
        (before[-1:], after[:1]),
        ([], after[:2]),
    )
    patterns = {
        " ".join([*left, slot, *right])
        for left, right in windows
        if any(map(str.isalpha, left + right))
    }
    instance = xxhash.xxh3_64_intdigest(value.encode()) >> 1
    return {
        "kind": kind,
        "start": start,
        "stop": stop,
        "instance": instance,
        "patterns": sorted(patterns),
    }


def _extract_mentions(text: str, min_length: int) -> Iterator[dict]:
    """Yield the seed mentions, then the candidates that overlap no seed. Candidates have a null kind."""
    seeds = find_known_identifiers(text)
    yield from (_build_mention(text, *seed) for seed in seeds)
    seed_spans = sorted(span for _, *span in seeds)
    seed_starts = [start for start, _ in seed_spans]
    running_max_stop = list(
        accumulate((stop for _, stop in seed_spans), max, initial=0)
    )
    for start, stop in map(re.Match.span, _CANDIDATE.finditer(text)):
        if (
            stop - start >= min_length
            and running_max_stop[bisect_left(seed_starts, stop)] <= start
        ):
            yield _build_mention(text, None, start, stop)


def _scan(piece: pa.RecordBatch, min_length: int) -> Columns:
    texts = pc.if_else(
        pc.match_substring_regex(piece["text"], _DIGIT_OR_AT_PATTERN),
        piece["text"],
        None,
    ).to_pylist()
    mentions = [
        list(_extract_mentions(text, min_length)) if text else [] for text in texts
    ]
    return {**{name: piece[name] for name in KEY}, "mentions": mentions}


def scan_mentions(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return each row's key and its seed and candidate ``mentions``. This is the only pass over the texts."""
    schema = f"doc_id long, text_hash long, mentions array<struct<{_MENTION_FIELDS}>>"
    return keep(
        map_chunks(
            select_keyed_texts(docs),
            partial(_scan, min_length=config.min_length),
            schema,
        ),
        "mentions",
    )


def _deterministic_sum(values: Column) -> Column:
    """Sum as decimals so that the result, and any threshold check on it, is independent of row order and partitioning."""
    return F.sum(values.cast("decimal(12,9)")).cast("double")


def _select_trusted_patterns(
    edges: DataFrame, labelled_instances: DataFrame, config: BootstrapConfig
) -> DataFrame:
    votes = join_group_summary(edges, labelled_instances, ["instance"]).groupBy(
        "pattern", "kind"
    )
    votes = votes.agg(
        _deterministic_sum(F.col("confidence")).alias("support"),
        F.count("*").alias("n"),
    )
    patterns = votes.groupBy("pattern").agg(
        F.max(F.struct("support", "kind")).alias("best"), F.sum("n").alias("n")
    )
    confidence = config.confidence(F.col("best.support"), F.col("n")).alias(
        "confidence"
    )
    scored = patterns.select(
        "pattern", "best.kind", confidence, F.col("n").alias("n_instances")
    )
    return scored.filter(F.col("confidence") >= config.min_confidence)


def _build_pattern_instance_edges(mentions: DataFrame) -> DataFrame:
    return mentions.select(
        "instance", F.explode("patterns").alias("pattern")
    ).distinct()


def _select_most_confident(scored_instances: DataFrame) -> DataFrame:
    best = scored_instances.groupBy("instance").agg(
        F.max(F.struct("confidence", "kind")).alias("best")
    )
    return best.select("instance", "best.kind", "best.confidence")


def _discover_instances(candidate_edges: DataFrame, patterns: DataFrame) -> DataFrame:
    """Label each matched candidate with the kind and confidence of its best pattern.

    Overlapping context windows aren't independent evidence, so their confidences are not combined.
    """
    return _select_most_confident(
        join_group_summary(candidate_edges, patterns, ["pattern"]).filter(
            F.isnotnull("kind")
        )
    )


def bootstrap_lexicon(
    doc_mentions: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> Lexicon:
    """Learn a lexicon by scoring the pattern-instance graph built from the output of ``scan_mentions``.

    A number that is a seed anywhere counts as labelled everywhere, regardless of digit grouping. Ties between
    kinds resolve to the name that sorts last.
    """
    mentions = doc_mentions.select(F.inline("mentions"))
    with workspace(doc_mentions.sparkSession) as stage:
        edges = stage(_build_pattern_instance_edges(mentions))
        seeds = (
            mentions.filter(F.isnotnull("kind"))
            .groupBy("instance")
            .agg(F.max("kind").alias("kind"))
        )
        labelled_instances = seeds = stage(seeds.withColumn("confidence", F.lit(1.0)))
        candidate_edges = stage(
            _build_pattern_instance_edges(mentions.filter(F.isnull("kind")))
        )
        for _ in range(config.iterations):
            patterns = stage(
                _select_trusted_patterns(edges, labelled_instances, config)
            )
            discovered = stage(_discover_instances(candidate_edges, patterns))
            if discovered.isEmpty():
                break
            labelled_instances = seeds.unionByName(
                discovered.join(seeds, "instance", "left_anti")
            )
        return Lexicon(
            keep(patterns, "context-patterns"),
            keep(discovered, "discovered-identifiers"),
        )


def _recognise_instances(doc_mentions: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the lexicon's instances plus the scanned candidates that match its patterns."""
    candidates = doc_mentions.select(F.inline("mentions")).filter(F.isnull("kind"))
    return _select_most_confident(
        lexicon.instances.unionByName(
            _discover_instances(
                _build_pattern_instance_edges(candidates), lexicon.patterns
            )
        )
    )


def find_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Return the key and personal data ``spans`` of every row of ``docs``, regardless of its ``doc_id``.

    A span has a ``kind`` from ``KINDS``, ``start`` and ``stop`` offsets in code points, a ``confidence``, and a flag
    for whether it was ``discovered`` from context. Seeds are always reported, with confidence 1. A discovered instance
    is reported wherever it occurs. Spans are sorted in ``KINDS`` order, then by start. Null and empty texts
    have no spans, and duplicate rows don't affect scores.

    A small batch has too few seeds to learn from. If the ``lexicon`` of a larger corpus is given, nothing is learned
    from ``docs``: the lexicon's patterns and instances are applied as is, so they can be reviewed and filtered first.
    """
    doc_mentions = scan_mentions(docs, config)
    instances = (
        bootstrap_lexicon(doc_mentions, config).instances
        if lexicon is None
        else _recognise_instances(doc_mentions, lexicon)
    )

    def build_span(mention: Column, confidence: Column, discovered: bool) -> Column:
        rank = F.array_position(F.lit(list(KINDS)), mention["kind"])
        fields = {
            "rank": rank,
            **{name: mention[name] for name in ("kind", "start", "stop")},
        }
        fields |= {"confidence": confidence, "discovered": F.lit(discovered)}
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    candidates = (
        doc_mentions.select(*KEY, F.inline("mentions"))
        .filter(F.isnull("kind"))
        .drop("kind", "patterns")
    )
    matches = join_group_summary(candidates, instances, ["instance"]).filter(
        F.isnotnull("kind")
    )
    discovered_span = build_span(
        F.struct("kind", "start", "stop"), F.col("confidence"), True
    )
    matches = matches.groupBy(*KEY).agg(F.collect_set(discovered_span).alias("found"))

    seeds = F.filter("mentions", lambda mention: F.isnotnull(mention["kind"]))
    spans = F.concat(
        F.transform(seeds, lambda seed: build_span(seed, F.lit(1.0), False)),
        F.coalesce("found", F.array()),
    )
    sorted_spans = F.transform(
        F.sort_array(spans), lambda span: span.dropFields("rank")
    )
    return left_join_results(doc_mentions, matches).select(
        *KEY, sorted_spans.alias("spans")
    )


def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def iter_redacted_segments(text: str, text_spans: list[dict]) -> Iterator[str]:
        cursor = 0
        for span in sorted(text_spans, key=lambda span: (span["start"], -span["stop"])):
            if span["start"] >= cursor:
                yield from (text[cursor : span["start"]], f"<{span['kind'].upper()}>")
            cursor = max(cursor, span["stop"])
        yield text[cursor:]

    rows = zip(texts.to_pylist(), spans.to_pylist())
    return pa.array(
        (
            "".join(iter_redacted_segments(text, text_spans)) if text_spans else None
            for text, text_spans in rows
        ),
        texts.type,
    )


def redact_personal_data(
    docs: DataFrame,
    config: BootstrapConfig = BootstrapConfig(),
    lexicon: Lexicon | None = None,
) -> DataFrame:
    """Replace each personal data span with a placeholder such as ``<EMAIL>``.

    Overlapping spans are merged and use the first span's placeholder. Texts without personal data, including
    null texts, are unchanged.
    """
    findings = (
        find_personal_data(docs, config, lexicon)
        .filter(F.size("spans") > 0)
        .dropDuplicates(list(KEY))
    )
    text = F.col("document.text")
    redacted = F.arrow_udf(_redact, "string")(
        F.when(F.isnotnull("spans"), text), "spans"
    )
    return replace_text(attach_results(docs, findings), F.coalesce(redacted, text))
