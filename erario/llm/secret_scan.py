"""Secret detection using regular expressions for known formats and randomness tests for unknown ones.

Every long token in a supported encoding is a candidate, and is reported unless the tests reject the null
hypothesis that it is random. Rejection thresholds are computed over the whole corpus with the Benjamini-Hochberg
procedure, stratified by encoding and power-of-two length bucket because the tests' power varies between them.
The expected fraction of dismissed candidates that are actually random is then at most the false discovery rate.
The threshold is therefore low where identifiers and paths are common, and high where secret keys are common.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from operator import itemgetter

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_chunks
from erario.llm.documents import select_keyed_texts
from erario.llm.randomness import infer_encoding, randomness_p_value
from erario.llm.staging import keep

# Known secret formats as (regex, capture group, minimum length of that group). Spans with the same
# start position are listed in this order.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
RANDOM_KIND = "random"

# Evidence is -log2(p-value), rounded down to fixed steps and capped. This keeps the p-values valid
# and bounds the size of their histogram.
_STEPS_PER_BIT = 8
_MAX_EVIDENCE_BITS = 64

_SPAN_FIELDS = "kind: string, start: long, stop: long"
_TEST_RESULT_FIELDS = "stratum: string, evidence: int"
_SCAN_SCHEMA = f"doc_id long, spans array<struct<{_SPAN_FIELDS}, {_TEST_RESULT_FIELDS}, token_hash: long, holder: struct<{_TEST_RESULT_FIELDS}>>>"


def _find_pattern_spans(text: str) -> list[dict]:
    spans = [
        {"kind": kind, "start": match.start(), "stop": match.end()}
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=itemgetter("start"))


def _compile_run_patterns(min_length: int) -> list[re.Pattern]:
    alphabets = (f"[A-Za-z0-9{symbols}]" for symbols in ("+/_-", "+/", "_-"))
    return [
        re.compile(f"(?<!{alphabet})({alphabet}{{{min_length},}})={{0,2}}")
        for alphabet in alphabets
    ]


def _find_candidate_tokens(
    text: str, run_patterns: list[re.Pattern]
) -> Iterator[re.Match]:
    """Yield long runs of base64 or base64url characters. Runs that mix both yield each alphabet's sub-runs instead."""
    combined_pattern, *encoding_patterns = run_patterns
    for run in combined_pattern.finditer(text):
        if any(pattern.fullmatch(run[0]) for pattern in encoding_patterns):
            yield run
        else:
            parts = {
                part.span(): part
                for pattern in encoding_patterns
                for part in pattern.finditer(text, *run.span())
            }
            yield from sorted(
                parts.values(), key=lambda part: (part.start(), -part.end())
            )


def _candidates(
    text: str, pattern_spans: list[dict], run_patterns: list[re.Pattern]
) -> Iterator[dict]:
    """Yield scored tokens not contained in a known-pattern span. ``holder`` is the enclosing candidate, if any."""
    starts = [span["start"] for span in pattern_spans]
    max_stops = list(
        accumulate((span["stop"] for span in pattern_spans), max, initial=0)
    )
    enclosing = None
    for match in _find_candidate_tokens(text, run_patterns):
        token = match[1]
        if max_stops[bisect_right(starts, match.start())] < match.end(1) and (
            encoding := infer_encoding(token)
        ):
            evidence_bits = -math.log2(
                max(randomness_p_value(token, encoding), 2.0**-_MAX_EVIDENCE_BITS)
            )
            candidate = {
                "kind": RANDOM_KIND,
                "start": match.start(),
                "stop": match.end(),
                "stratum": f"{encoding}/{len(token).bit_length()}",
                "evidence": int(evidence_bits * _STEPS_PER_BIT),
                "token_hash": xxhash.xxh3_64_intdigest(token.encode()) >> 1,
                "holder": (
                    enclosing
                    if enclosing and match.end() <= enclosing["stop"]
                    else None
                ),
            }
            enclosing = candidate["holder"] or candidate
            yield candidate


def _scan(piece: pa.RecordBatch, min_length: int) -> Columns:
    spans_per_doc = []
    run_patterns = _compile_run_patterns(min_length)
    for text in piece["text"].to_pylist():
        pattern_spans = _find_pattern_spans(text)
        spans_per_doc.append(
            sorted(
                [*pattern_spans, *_candidates(text, pattern_spans, run_patterns)],
                key=itemgetter("start"),
            )
        )
    return {"doc_id": piece["doc_id"], "spans": spans_per_doc}


def compute_evidence_thresholds(
    candidates_df: DataFrame, false_discovery_rate: float
) -> dict[str, int]:
    """Return the minimum ``evidence`` that marks a token as non-random, for each ``stratum`` that has such a token.

    Duplicate tokens are counted once. There are at most 32 strata per encoding.
    """
    histogram_df = candidates_df.groupBy("stratum", "evidence").agg(
        F.count_distinct("token_hash").alias("n")
    )
    stratum_window = Window.partitionBy("stratum")
    tail_fraction = F.sum("n").over(stratum_window.orderBy(F.desc("evidence"))) / F.sum(
        "n"
    ).over(stratum_window)
    p_value = F.pow(2.0, -F.col("evidence") / _STEPS_PER_BIT)
    significant_df = histogram_df.withColumn(
        "passes", p_value <= false_discovery_rate * tail_fraction
    ).filter("passes")
    return dict(significant_df.groupBy("stratum").agg(F.min("evidence")).collect())


def find_secrets(
    docs: DataFrame, min_length: int = 20, false_discovery_rate: float = 0.02
) -> DataFrame:
    """Return one row per input row, regardless of ``doc_id``, with ``(kind, start, stop)`` spans sorted by start.

    Positions are code point offsets. The kind is either a key of ``PATTERNS``, whose matches are always reported,
    or ``random`` for a token of at least ``min_length`` characters whose randomness is not rejected. Spans of
    different kinds may overlap, as may the base64 and base64url tokens of a run that mixes both alphabets, but a
    token nested in a reported token is omitted. Null and empty texts have no spans, and duplicate rows do not
    affect the thresholds.
    """
    if min_length < 4:
        raise ValueError("the battery needs at least four characters")
    scan = partial(_scan, min_length=min_length)
    scanned_df = keep(
        map_chunks(select_keyed_texts(docs).drop("text_hash"), scan, _SCAN_SCHEMA),
        "secret-candidates",
    )
    thresholds = compute_evidence_thresholds(
        scanned_df.select(F.inline("spans")).filter(F.col("kind") == RANDOM_KIND),
        false_discovery_rate,
    )
    threshold_map = F.create_map(
        *(F.lit(item) for pair in thresholds.items() for item in pair)
    ).cast("map<string,int>")

    def is_non_random(span: Column) -> Column:
        return F.coalesce(
            span["evidence"] >= F.try_element_at(threshold_map, span["stratum"]),
            F.lit(False),
        )

    def should_report(span: Column) -> Column:
        return ~is_non_random(span) & (
            F.isnull(span["holder"]) | is_non_random(span["holder"])
        )

    internal_fields = "stratum", "evidence", "token_hash", "holder"
    spans = F.transform(
        F.filter("spans", should_report), lambda span: span.dropFields(*internal_fields)
    )
    return scanned_df.select("doc_id", spans.alias("spans"))
