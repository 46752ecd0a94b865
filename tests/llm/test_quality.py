import math
import random
from collections import Counter
from fractions import Fraction

import pytest

from erario.llm.quality import drop_low_quality, fit_prior, evaluate_documents
from erario.llm.reports import quality_report
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    split_on_ascii_whitespace,
    make_random_words,
    read_sample_rows,
    text_of,
    write_corpus,
)
from tests.support import collect_sorted_rows


def _reference_quality_signals(text):
    words = split_on_ascii_whitespace(text)
    lines = [
        line for line in (text or "").split("\n") if split_on_ascii_whitespace(line)
    ]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeated = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 20 or 100 * n_repeated > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_quality_signals_match_reference(spark, sample_dir, tmp_path):
    rng = random.Random(1)
    repeated_words = make_random_words(15, "twice") * 2
    texts = [
        "a " * 8,
        "a " * 9,
        "x\n\nx\n \n \nx\r\n<#>",
        text_of(make_random_words(19, 1)),
        text_of(make_random_words(20, 1)),
    ]
    texts += [
        text_of(repeated_words, make_random_words(size, "once")) for size in (69, 70)
    ]
    texts += [text_of(rng.choices("ab", k=rng.randrange(60))) for _ in range(50)]
    rows = [
        *read_sample_rows(sample_dir),
        *make_edge_case_rows(),
        *enumerate(texts, -100),
    ]
    report = quality_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:7] for row in report) == sort_rows(
        (doc_id, *_reference_quality_signals(text)) for doc_id, text in rows
    )
    assert all(row.kept != row.base_failed for row in report)


@pytest.fixture(scope="module")
def hosted(spark):
    """Build a corpus with fixed (good, bad) document counts per host. Only good documents have positive IDs."""
    hosts = {
        "farm": (10, 90),
        "tiny": (1, 2),
        None: (1, 30),
        **{f"site {n}": (30, n % 12) for n in range(96)},
    }
    good, spam = text_of(make_random_words(25, "good")), "$$$ " + "### ".join(
        make_random_words(25, "spam")
    )
    rows = [
        (1, good, "en", host)
        for host, (n_good, _) in hosts.items()
        for _ in range(n_good)
    ]
    rows += [
        (-1, spam if h == "farm" else None, None, h)
        for h, (_, n_bad) in hosts.items()
        for _ in range(n_bad)
    ]
    return documents(spark, rows)


def test_good_documents_are_rejected_only_for_hosts_with_high_smoothed_failure_rate(
    hosted,
):
    result_by_host = {
        row.host: row
        for row in evaluate_documents(hosted).filter("doc_id > 0").collect()
    }
    assert [host for host, row in result_by_host.items() if not row.kept] == ["farm"]
    assert (
        result_by_host["tiny"].host_failure_rate
        < 0.5
        < result_by_host["farm"].host_failure_rate
        < 0.9
    )
    assert result_by_host[None].host_failure_rate is None


def test_drop_low_quality_leaves_retained_rows_unchanged(hosted):
    assert collect_sorted_rows(drop_low_quality(hosted)) == collect_sorted_rows(
        hosted.filter("doc_id > 0 AND source IS DISTINCT FROM 'farm'")
    )


def test_fit_prior_recovers_beta_distribution_parameters(spark):
    rng = random.Random(1)
    sizes = [rng.randrange(1, 200) for _ in range(3000)]
    hosts = [
        (size, rng.binomialvariate(size, rng.betavariate(4, 16))) for size in sizes
    ]
    assert fit_prior(
        make_df(spark, "n_docs long, n_failed long", hosts)
    ) == pytest.approx((0.2, 20), rel=0.1)
    assert fit_prior(make_df(spark, "n_docs long, n_failed long", [(10, 1)])) == (
        0.1,
        math.inf,
    )


def _reference_shrinkage_rates(hosts):
    """Return posterior mean failure rates as exact fractions, using the method-of-moments intra-host correlation."""
    total = sum(size for size, _ in hosts)
    mean = Fraction(sum(failed for _, failed in hosts), total)
    chi_square = sum(
        size * (Fraction(failed, size) - mean) ** 2 for size, failed in hosts
    ) / (mean * (1 - mean))
    max_expected = sum(size * (1 - Fraction(size, total)) for size, _ in hosts)
    correlation = min(
        max((chi_square - len(hosts) + 1) / (max_expected - len(hosts) + 1), 0), 1
    )
    weights = [size * correlation / (1 + (size - 1) * correlation) for size, _ in hosts]
    return [
        mean + weight * (Fraction(failed, size) - mean)
        for weight, (size, failed) in zip(weights, hosts)
    ]


def _generate_host_counts(seed):
    rng = random.Random(seed)
    sizes = rng.choices(range(1, 9), k=150)
    return [
        (size, rng.binomialvariate(size, rng.betavariate(0.5, 1))) for size in sizes
    ]


@pytest.mark.parametrize(
    ("hosts", "n_rejected"),
    [
        ([(4, 0)] * 95 + [(4, 4)] * 5, 5),
        ([(10, 1)] * 20 + [(1, 1)], 0),
        (_generate_host_counts(1), None),
    ],
)
def test_host_failure_rates_and_filter_decisions_match_reference(
    spark, hosts, n_rejected
):
    good, spam = text_of(make_random_words(25, "good")), "### ".join(
        make_random_words(25, "spam")
    )
    rows = [
        (n, spam if i < bad else good, "en", str(n))
        for n, (size, bad) in enumerate(hosts)
        for i in range(size)
    ]
    actual = collect_sorted_rows(
        evaluate_documents(documents(spark, rows))
        .select("doc_id", "host_failure_rate", "kept")
        .distinct()
    )
    assert actual == [
        (n, pytest.approx(float(rate)), rate <= 0.5)
        for n, rate in enumerate(_reference_shrinkage_rates(hosts))
    ]
    actual_rejected = sum(not kept for *_, kept in actual)
    assert actual_rejected > 20 if n_rejected is None else actual_rejected == n_rejected


def test_documents_are_evaluated_independently_without_source_column(spark):
    docs = make_df(
        spark,
        "doc_id long, text string",
        [(1, text_of(make_random_words(25, 1))), (2, "short"), (3, None)],
    )
    assert collect_sorted_rows(drop_low_quality(docs), "doc_id") == [(1,)]


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert quality_report(spark, empty_corpus).collect() == []
