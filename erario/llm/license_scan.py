"""License text detection by diagonal voting, using only built-in Spark functions.

Every word n-gram of every document is joined on its hash to the positions where it occurs in a template.
Each hit votes for a diagonal: the document position at which the template would start. Inserted or
deleted words shift the rest of a notice to a nearby diagonal, so neighboring diagonals are
merged into one candidate. The spans around each candidate are verified by word-level edit distance.
Each hit carries a small context window for that step, so full texts are never shuffled.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.functions.arrays import let
from erario.llm.documents import KEY, left_join_results, select_keyed_texts
from erario.llm.license_templates import TEMPLATES, Template
from erario.llm.staging import keep
from erario.llm.words import (
    ALPHANUMERIC_WORD_PATTERN,
    LOWERCASE_ALPHANUMERIC_TRANSLATION,
    ascii_lower,
    extract_words,
)

# Each word is encoded as one character for ``levenshtein``. This range has 20,000 characters of equal encoded width.
_FIRST_SYMBOL = 0x4E00
_MAX_TEMPLATE_WORDS = 20_000


class _TokenizedTemplate(NamedTuple):
    label: str
    words: list[str]
    gram: int
    max_edits: int

    @classmethod
    def of(cls, template: Template, ngram_size: int) -> _TokenizedTemplate:
        words = [
            word.decode()
            for word in template.text.encode()
            .translate(LOWERCASE_ALPHANUMERIC_TRANSLATION)
            .split()
        ]
        if not 0 < len(words) <= _MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"a template for {template.label} needs 1 to {_MAX_TEMPLATE_WORDS} words"
            )
        max_edits = math.floor(round(len(words) * (1 - template.min_similarity), 6))
        return cls(template.label, words, min(ngram_size, len(words)), max_edits)

    def record(self) -> dict:
        """Return the fields as a dict, with ``min_votes`` added.

        An edit affects at most ``gram`` n-grams, so any span within ``max_edits`` has at least ``min_votes`` votes.
        """
        return self._asdict() | {
            "min_votes": len(self.words) - self.gram + 1 - self.gram * self.max_edits
        }

    def places_in(self, other: _TokenizedTemplate) -> list[int]:
        """Return the word offsets at which this template occurs within a strictly longer one."""
        length_diff = len(other.words) - len(self.words)
        return [
            i
            for i in range(length_diff + 1)
            if length_diff and other.words[i : i + len(self.words)] == self.words
        ]


def _nested_literal(value: object, schema: str) -> Column:
    """Build a nested literal in a single call to Spark, which constant-folds it during planning."""
    return F.parse_json(F.lit(json.dumps(value))).cast(schema)


def _ngram_hashes(words: Column, ngram_size: int) -> Column:
    """Hash the n-gram at each position. N-grams that run past the end never match a template n-gram."""
    return F.transform(
        words,
        lambda _, i: F.xxhash64(
            F.lit(ngram_size), *(F.get(words, i + k) for k in range(ngram_size))
        ),
    )


def _find_ngram_hits(
    tokenized_df: DataFrame, template_specs: Column, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Return the ``diagonal`` of each n-gram shared with a ``template``, and the ``context`` starting at word ``first``."""

    def explode_hashes(df: DataFrame, *columns: str) -> DataFrame:
        hashes_by_size = F.array(
            *(_ngram_hashes(F.col("words"), size) for size in ngram_sizes)
        )
        hashes_df = df.select(
            *columns, F.posexplode_outer(hashes_by_size).alias("gram_no", "hashes")
        )
        return hashes_df.select(
            *columns, "gram_no", F.posexplode_outer("hashes").alias("position", "hash")
        )

    templates_df = tokenized_df.sparkSession.range(1).select(
        F.posexplode(template_specs).alias("template", "wording")
    )
    templates_df = templates_df.select("template", "wording.*").withColumns(
        {
            "last": F.size("words") - F.col("gram"),
            "span": F.size("words") + 2 * F.col("max_edits"),
        }
    )
    lookup_df = explode_hashes(
        templates_df, "template", "gram", "last", "span", "max_edits"
    ).withColumnRenamed("position", "place")
    lookup_df = lookup_df.filter(
        (F.lit(list(ngram_sizes))[F.col("gram_no")] == F.col("gram"))
        & (F.col("place") <= F.col("last"))
    )
    hits_df = explode_hashes(tokenized_df, *KEY, "words").join(
        F.broadcast(lookup_df.drop("gram_no")), "hash"
    )
    diagonal = F.col("position") - F.col("place")
    context_start = F.greatest(diagonal - F.col("max_edits"), F.lit(0))
    context = F.array_join(F.slice("words", context_start + 1, F.col("span")), " ")
    return hits_df.select(
        *KEY,
        "template",
        diagonal.alias("diagonal"),
        context_start.alias("first"),
        context.alias("context"),
    )


def _candidates(
    hits_df: DataFrame, template_specs: Column, max_shift: int
) -> DataFrame:
    """Return the diagonals with enough votes to be a possible match for their template.

    Each diagonal's votes are summed with those of the diagonals within the template's ``max_edits``. Unlike merging
    neighbors transitively, this keeps a candidate about as long as the template, however repetitive the text is.
    """
    spec = template_specs[F.col("template")]
    diagonal = F.col("diagonal")
    votes_df = hits_df.groupBy(*hits_df.columns).agg(F.count("*").alias("votes"))
    window = (
        Window.partitionBy(*KEY, "template")
        .orderBy("diagonal")
        .rangeBetween(-max_shift, max_shift)
    )
    votes_df = votes_df.withColumn(
        "nearby", F.collect_list(F.struct("diagonal", "votes")).over(window)
    )
    band = F.filter(
        "nearby",
        lambda neighbor: F.abs(neighbor["diagonal"] - diagonal) <= spec["max_edits"],
    )
    band_votes = F.aggregate(
        band, F.lit(0).cast("long"), lambda acc, neighbor: acc + neighbor["votes"]
    )
    return votes_df.filter(band_votes >= spec["min_votes"])


def _align_candidates(
    candidates_df: DataFrame, template_specs: Column, symbols: Column
) -> DataFrame:
    """Return each document's ``spans``: for each candidate, the nearby span with the fewest ``edits`` from the template."""
    spec = template_specs[F.col("template")]
    diagonal = F.col("diagonal")
    context_start = F.col("first")

    def encode_words(words: Column) -> Column:
        return F.concat_ws(
            "",
            F.transform(
                words, lambda word: symbols[F.array_position(spec["words"], word)]
            ),
        )

    def find_best_span(encoded_pair: Column) -> Column:
        encoded_context = encoded_pair[0]
        encoded_template = encoded_pair[1]

        def score_span(start: Column, stop: Column) -> Column:
            edits = F.levenshtein(
                F.substr(encoded_context, start - context_start + 1, stop - start),
                encoded_template,
            )
            return F.struct(
                edits.alias("edits"), start.alias("start"), stop.alias("stop")
            )

        max_edits = spec["max_edits"]
        end = diagonal + F.length(encoded_template)
        stops = F.sequence(
            *(
                F.least(end + shift, context_start + F.length(encoded_context))
                for shift in (-max_edits, max_edits)
            )
        )
        starts = F.sequence(
            context_start, F.greatest(diagonal + max_edits, context_start)
        )
        return F.array_min(
            F.flatten(
                F.transform(
                    starts, lambda a: F.transform(stops, lambda b: score_span(a, b))
                )
            )
        )

    best_span = let(
        F.array(encode_words(F.split("context", " ")), encode_words(spec["words"])),
        find_best_span,
    )
    spans_df = candidates_df.select(*KEY, "template", F.inline(F.array(best_span)))
    return spans_df.groupBy(*KEY).agg(
        F.collect_set(F.struct("template", "start", "stop", "edits")).alias("spans")
    )


def _select_best_matches(
    scored_spans: Column, template_specs: Column, max_shift: int
) -> Column:
    """Return the spans within ``max_edits``, dropping any that a better match of the same template overlaps by over half."""

    def sort_key(span: Column) -> Column:
        return F.array(span["edits"], span["start"], span["stop"])

    def suppress_overlaps(sorted_spans: Column) -> Column:
        def suppresses(other: Column, span: Column) -> Column:
            overlap = F.least(other["stop"], span["stop"]) - F.greatest(
                other["start"], span["start"]
            )
            is_conflict = (other["template"] == span["template"]) & (
                2 * overlap > span["stop"] - span["start"]
            )
            return is_conflict & (sort_key(other) < sort_key(span))

        def should_keep(span: Column, index: Column) -> Column:
            # Variants of one occurrence differ by at most ``max_shift`` at either end, so they sort close together.
            max_variants = (2 * max_shift + 1) ** 2
            neighbors = F.slice(
                sorted_spans,
                F.greatest(index + 1 - max_variants, F.lit(1)),
                2 * max_variants + 1,
            )
            return (span["edits"] == 0) | ~F.exists(
                neighbors, lambda other: suppresses(other, span)
            )

        return F.filter(sorted_spans, should_keep)

    def to_match(span: Column) -> Column:
        spec = template_specs[span["template"]]
        fields = {
            "start": span["start"].cast("long"),
            "stop": span["stop"].cast("long"),
            "template": span["template"],
            "label": spec["label"],
            "similarity": 1 - span["edits"] / F.size(spec["words"]),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    valid_spans = F.filter(
        scored_spans,
        lambda span: span["edits"] <= template_specs[span["template"]]["max_edits"],
    )
    return F.sort_array(
        F.transform(let(F.sort_array(valid_spans), suppress_overlaps), to_match)
    )


def find_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, ngram_size: int = 3
) -> DataFrame:
    """Return one row per row of ``docs``, regardless of ``doc_id``, with ``n_words`` and ``matches`` sorted by start.

    A match has zero-based ``start`` and ``stop`` word offsets, the index and ``label`` of its ``template``,
    and a ``similarity``: one minus its edits per template word. Every exact occurrence is found, even
    if it overlaps another. A fuzzy match needs ``ngram_size`` consecutive words intact, and ties are
    broken in favor of the earliest, then shortest, span. Null and empty texts have no matches.
    The templates are broadcast; their size doesn't depend on the corpus.
    """
    tokenized = [_TokenizedTemplate.of(template, ngram_size) for template in templates]
    fields = (
        "label: string, words: array<string>, gram: int, max_edits: int, min_votes: int"
    )
    template_specs = _nested_literal(
        [t.record() for t in tokenized], f"array<struct<{fields}>>"
    )
    max_shift = max(t.max_edits for t in tokenized)
    max_words = max(len(t.words) for t in tokenized)
    symbols = F.split(
        F.lit(" ".join(chr(_FIRST_SYMBOL + n) for n in range(max_words + 1))), " "
    )
    texts_df = select_keyed_texts(docs)
    words = extract_words(ascii_lower("text"), ALPHANUMERIC_WORD_PATTERN)

    hits_df = _find_ngram_hits(
        texts_df.withColumn("words", words),
        template_specs,
        sorted({t.gram for t in tokenized}),
    )
    spans_df = _align_candidates(
        _candidates(hits_df, template_specs, max_shift), template_specs, symbols
    )
    matches_df = keep(
        spans_df.select(
            *KEY,
            _select_best_matches(F.col("spans"), template_specs, max_shift).alias(
                "matches"
            ),
        ),
        "license-matches",
    )
    counts_df = texts_df.select(
        *KEY,
        F.regexp_count("text", F.lit(ALPHANUMERIC_WORD_PATTERN))
        .cast("long")
        .alias("n_words"),
    )
    return left_join_results(counts_df, matches_df).select(
        "doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
    )


def most_specific_labels(
    matches: Column, templates: Sequence[Template] = TEMPLATES
) -> Column:
    """Return the distinct labels of the matches that aren't part of a longer template matched at the same location.

    For example, "Creative Commons Attribution-NonCommercial" gives ``cc-by-nc`` but not the more permissive ``cc-by``.
    """
    tokenized = [_TokenizedTemplate.of(template, 1) for template in templates]
    n_templates = len(templates)
    # Encode each match as a single integer key: start * n_templates + template.
    nested_keys = [
        [
            pos * n_templates + i
            for i, inner in enumerate(tokenized)
            for pos in inner.places_in(outer)
        ]
        for outer in tokenized
    ]
    nested_keys, labels = _nested_literal(
        nested_keys, "array<array<long>>"
    ), _nested_literal([t.label for t in tokenized], "array<string>")
    match_keys = F.transform(
        matches, lambda match: match["start"] * n_templates + match["template"]
    )
    implied_keys = F.transform(
        matches,
        lambda m: F.transform(
            nested_keys[m["template"]], lambda key: m["start"] * n_templates + key
        ),
    )
    return F.array_distinct(
        F.transform(
            F.array_except(match_keys, F.flatten(implied_keys)),
            lambda key: labels[key % n_templates],
        )
    )
