import math
import random
import statistics
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from erario.llm import token_blocks
from erario.llm.katz import (
    KatzModel,
    good_turing_discounts,
    train_and_score,
    train_katz,
)
from erario.llm.reports import language_model_report
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    split_on_ascii_whitespace,
    read_sample_rows,
    text_of,
)
from tests.support import collect_sorted_rows


def _tokenize(text):
    return [*split_on_ascii_whitespace(ascii_lower(text)), None]


class ReferenceKatzModel:
    """Floating-point reference implementation of Katz backoff, with backoff weights from summed probabilities."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for ngram in (ngram for text in texts for ngram in self.grams(text)):
            for offset in range(order):
                self.followers[ngram[offset:-1]][ngram[-1]] += 1
        self.tallies = Counter(
            (len(ctx), count)
            for ctx, counts in self.followers.items()
            for count in counts.values()
        )
        self.weight, self.total, self.ratios = (
            cache(self.weight),
            cache(self.total),
            cache(self.ratios),
        )

    def grams(self, text):
        padded = [" "] * (self.order - 1) + _tokenize(text)
        return zip(*(padded[offset:] for offset in range(self.order)))

    def ratios(self, context_length):
        def katz_ratios(n):
            correction = 6 * n[6] / n[1] if n[1] else 1
            valid_counts = (r for r in range(1, 6) if n[r] and correction < 1)
            ratios = {
                r: ((r + 1) * n[r + 1] / n[r] / r - correction) / (1 - correction)
                for r in valid_counts
            }
            return {r: ratio for r, ratio in ratios.items() if 0 < ratio < 1}

        n = [self.tallies[context_length, r] for r in range(7)]
        points = [(math.log(r), math.log(n[r])) for r in range(7) if n[r]]
        if len(katz_ratios(n)) < 5 and len(points) > 1:
            n = [
                r and r ** statistics.linear_regression(*zip(*points)).slope
                for r in range(7)
            ]
        return katz_ratios(n)

    def discounted(self, context, count):
        return (
            count
            if count > 5
            else count * self.ratios(len(context)).get(count, 1 - 0.5 / count)
        )

    def total(self, context):
        counts = self.followers[context].values()
        return sum(counts) + all(count > 5 for count in counts)

    def weight(self, context):
        seen = self.followers[context]
        leftover = 1 - sum(self.probability(context, token) for token in seen)
        return (
            leftover / (1 - sum(self.probability(context[1:], token) for token in seen))
            if context
            else leftover
        )

    def probability(self, context, token):
        if count := self.followers[context][token]:
            return self.discounted(context, count) / self.total(context)
        return self.weight(context) * (
            self.probability(context[1:], token) if context else 1
        )

    def score(self, text):
        return sum(
            math.log10(self.probability(ngram[:-1], ngram[-1]))
            for ngram in self.grams(text)
        )


def _make_skewed_text(rng, n_words):
    return text_of(f"W{int(rng.paretovariate(0.7))}" for _ in range(n_words))


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *((n, _make_skewed_text(rng, 30)) for n in range(150)),
        *[(200, "always together")] * 9,
        *make_edge_case_rows()[:-1],
    ]


@pytest.fixture(scope="module")
def trigrams(spark, training):
    return train_katz(documents(spark, training), order=3)


def test_trigram_scores_match_reference(spark, training, trigrams, monkeypatch):
    rng = random.Random(2)
    rows = [
        *training,
        *((n, _make_skewed_text(rng, 30)) for n in range(300, 340)),
        (400, "always apart"),
        make_edge_case_rows()[-1],
    ]
    monkeypatch.setattr(token_blocks, "BLOCK_BYTES", 2000)
    actual = collect_sorted_rows(
        KatzModel(spark, trigrams.folder).score(documents(spark, rows)),
        "doc_id",
        "n_tokens",
        "score",
    )
    reference = ReferenceKatzModel([text for _, text in training], 3)
    expected = sort_rows(
        (doc_id, len(_tokenize(text)), reference.score(text)) for doc_id, text in rows
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-4
    )


def test_probabilities_sum_to_one_for_each_context(spark, training, trigrams):
    vocabulary = {token for _, text in training for token in _tokenize(text)} | {
        "never-seen"
    }
    contexts = [
        "",
        "w1",
        "w1 w1",
        "w2 w9",
        "always",
        "always together",
        "never-seen w1",
        "never-seen never-seen",
    ]
    rows = [
        (n, f"{context} {token or ''}")
        for n, context in enumerate(contexts)
        for token in vocabulary
    ]
    totals = Counter()
    for row in trigrams.score(documents(spark, rows), per_token=True).collect():
        totals[row.doc_id] += 10 ** row.token_scores[len(contexts[row.doc_id].split())]
    assert list(totals.values()) == pytest.approx([1] * len(contexts), abs=1e-12)


def test_report_matches_reference_and_beats_baseline_on_held_out_documents(
    spark, sample_dir
):
    rows = [
        (n, zlib.crc32(str(n).encode()) % 5 == 1, text)
        for n, text in sorted(read_sample_rows(sample_dir))
    ]
    texts = [text for _, held_out, text in rows if not held_out]
    counts = Counter(token for text in texts for token in _tokenize(text))
    reference = ReferenceKatzModel(texts, 3)
    total_tokens = counts.total()
    report = language_model_report(spark, sample_dir).sort("doc_id").collect()
    for actual, (doc_id, held_out, text) in zip(report, rows, strict=True):
        token_counts = [counts[token] for token in _tokenize(text)]
        assert actual[:5] == (
            doc_id,
            held_out,
            len(token_counts),
            sum(map(bool, token_counts)),
            total_tokens,
        )
        baseline = sum(
            math.log10((count + 0.5) / (total_tokens + 0.5 * (len(counts) + 1)))
            for count in token_counts
        )
        assert actual.base_score == pytest.approx(baseline, rel=1e-12)
        assert actual.score == pytest.approx(reference.score(text), rel=1e-4)
    assert sum(row.score - row.base_score for row in report if row.held_out) > 0


@pytest.mark.parametrize("order", [1, 4])
def test_train_and_score_matches_reference_for_other_ngram_orders(
    spark, training, order
):
    scores_df, summary = train_and_score(
        documents(spark, training), F.col("doc_id") % 3 > 0, order
    )
    reference = ReferenceKatzModel(
        [text for doc_id, text in training if (doc_id or 0) > 0 and doc_id % 3], order
    )
    expected = sort_rows(
        (doc_id, len(_tokenize(text)), reference.score(text))
        for doc_id, text in training
    )
    actual = collect_sorted_rows(scores_df, "doc_id", "n_tokens", "score")
    assert [row[2] for row in actual] == pytest.approx(
        [row[2] for row in expected], rel=1e-4
    )
    assert summary.n_tokens == reference.followers[()].total()


def test_count_spike_from_duplicates_uses_smoothing_instead_of_fixed_discount():
    discounts = good_turing_discounts([0, 90_000, 9_000, 3_000, 1_200, 2_500, 400, 0])
    assert len(set(discounts)) == len(discounts)
    assert good_turing_discounts([0] * 8)[1] not in discounts


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert language_model_report(spark, empty_corpus).collect() == []


def test_model_trained_on_empty_corpus_returns_zero_scores(spark):
    model = train_katz(documents(spark, []), order=2)
    assert collect_sorted_rows(
        model.score(documents(spark, [(1, "a b"), (2, None)]))
    ) == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert model.score(documents(spark, [])).collect() == []
