"""All passwords, tokens and keys in this module are synthetic test data."""

import math
import random
import re
from collections import Counter

import pytest

from erario.llm.randomness import (
    ENCODINGS,
    infer_encoding,
    randomness_p_value,
    runs_test_p_value,
    serial_correlation_p_value,
    uniformity_p_value,
)
from erario.llm.reports import secret_report
from erario.llm.secret_scan import compute_evidence_thresholds, find_secrets
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
    write_corpus,
)
from tests.support import collect_sorted_rows

KEY = "".join(random.Random(0).choices("".join(ENCODINGS["base62"]), k=28))
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 16),
    "hex": ("[0-9a-f]+", 0, 32),
}


def _reference_secret_scan(text):
    matches = sorted(
        (match.start(), rank, kind, match.end())
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = Counter(kind for _, _, kind, _ in matches)
    return *(counts[kind] for kind in SECRET_PATTERNS), sha256(
        ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in matches)
    )


def test_pattern_matches_agree_with_reference_scan(spark, sample_dir, tmp_path):
    texts = [
        "😀 PassWord' = 'abcdefgh token=short secret:token=12345678",
        "toKen=abcdefgh ſecret=abcdefgh apikey=\nabcdefgh",
        f"AKIA{'B' * 11} AKIA{'1' * 32} {'a' * 31} api_key: {'f' * 32}",
    ]
    rows = [
        *read_sample_rows(sample_dir),
        *make_edge_case_rows(),
        *enumerate(texts, -5),
    ]
    report_df = secret_report(spark, write_corpus(tmp_path, rows)).drop(
        "spans", "n_random"
    )
    assert collect_sorted_rows(report_df) == sort_rows(
        (doc_id, *_reference_secret_scan(text)) for doc_id, text in rows
    )


def test_reports_random_token_unless_covered_by_pattern_match(spark):
    text = f"😀 {KEY}== token={KEY} Donaudampfschifffahrtsgesellschaft"
    secrets_df = find_secrets(documents(spark, [(1, text), (1, text), (None, None)]))
    assert collect_sorted_rows(secrets_df) == [
        (None, []),
        *[(1, [("random", 2, 32), ("assign", 33, 67)])] * 2,
    ]


def test_detects_key_in_mixed_alphabet_string(spark):
    # These keys and URLs are synthetic.
    url_safe = f"{KEY[:9]}-{KEY[9:18]}_{KEY[18:]}"
    standard = f"{KEY[:9]}+{KEY[9:18]}/{KEY[18:]}=="
    cases = [
        ("https://example.org/v1/", url_safe, "/raw"),
        ("key_", standard, ""),
        ("a_", f"/{KEY}/", "_b"),
    ]
    cases.append(("my_" + "service/account/provider/" * 4, KEY, "/latest"))
    secrets_df = find_secrets(
        documents(spark, [(n, "".join(parts)) for n, parts in enumerate(cases)])
    )
    expected_spans = [
        [("random", len(prefix), len(prefix + key))] for prefix, key, _ in cases
    ]
    assert collect_sorted_rows(secrets_df) == list(enumerate(expected_spans))


def test_flags_random_keys_but_not_identifiers(spark):
    rng = random.Random(1)
    words = "abstract factory request handler user account service provider index latest report value config".split()
    keys = [
        "".join(rng.choices("".join(c), k=k))
        for c in ENCODINGS.values()
        for k in (20, 28, 44, 90) * 10
    ]
    identifiers = [
        "".join(word.title() for word in rng.sample(words, 5)) for _ in range(150)
    ]
    identifiers += [
        f"{sep.join(rng.sample(words, 4))}{sep}{n}" for n in range(60) for sep in "/_-"
    ]
    identifiers += [
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "A1b" * 9,
        "0" * 15 + "F" * 15,
    ]
    rows = [
        *((1, f"see {key}.") for key in keys),
        *((0, f"see {identifier}.") for identifier in identifiers),
    ]
    flagged = Counter(
        doc_id
        for doc_id, spans in find_secrets(documents(spark, rows)).collect()
        if spans
    )
    assert flagged[1] >= 0.96 * len(keys)
    assert flagged[0] <= 0.01 * len(identifiers)


def test_reported_tokens_match_reference_benjamini_hochberg(spark):
    rng = random.Random(2)
    strata = {}
    expected = set()
    for _ in range(600):
        alphabet = rng.sample("".join(ENCODINGS["base62"]), rng.choice([8, 25, 62]))
        token = "".join(rng.choices(alphabet, k=rng.randrange(20, 70)))
        if encoding := infer_encoding(token):
            p_value = 2 ** (
                math.ceil(
                    8 * math.log2(max(randomness_p_value(token, encoding), 2**-64))
                )
                / 8
            )
            strata.setdefault((encoding, len(token).bit_length()), []).append(
                (p_value, token)
            )
    for stratum in map(sorted, strata.values()):
        n_rejected = max(
            (
                rank
                for rank, (p, _) in enumerate(stratum, 1)
                if p <= 0.02 * rank / len(stratum)
            ),
            default=0,
        )
        expected |= {token for _, token in stratum[n_rejected:]}
    tokens = [token for stratum in strata.values() for _, token in stratum]
    flagged_df = find_secrets(documents(spark, list(enumerate(tokens)))).filter(
        "size(spans) > 0"
    )
    assert 100 < len(expected) < len(tokens) - 100
    assert {tokens[row.doc_id] for row in flagged_df.collect()} == expected


def test_evidence_thresholds_are_computed_per_stratum(spark):
    # An evidence score of 48 corresponds to p = 1/64, and 160 to roughly p = 1e-6.
    strata = {
        "mostly words": [160] * 8 + [48, 0],
        "mostly keys": [160, 48] + [0] * 8,
        "only keys": [48] + [0] * 9,
    }
    rows = [
        (stratum, evidence, n)
        for stratum, values in strata.items()
        for n, evidence in enumerate(values)
    ]
    candidates = make_df(
        spark,
        "stratum string, evidence int, token_hash long",
        rows + [("mostly keys", 160, 0)] * 99,
    )
    assert compute_evidence_thresholds(candidates, 0.02) == {
        "mostly words": 48,
        "mostly keys": 160,
    }


def test_randomness_tests_and_encoding_inference_match_known_values():
    assert uniformity_p_value([18, 12, 10, 10, 5, 5], [1 / 6] * 6) == pytest.approx(
        0.0376, abs=0.001
    )
    assert (
        runs_test_p_value([0] * 10 + [1] * 10)
        == runs_test_p_value([0, 1] * 10)
        == pytest.approx(9.4e-5, rel=0.01)
    )
    assert (
        serial_correlation_p_value(list(range(30)))
        < 1e-5
        < 0.2
        < serial_correlation_p_value(random.Random(1).sample(range(30), 30))
    )
    tokens = [
        "12ab",
        "12AB",
        "AZ27",
        "az19",
        "AZ19",
        "aZ19",
        "aZ+",
        "aZ_",
        "words",
        "1234",
        "a+_",
    ]
    assert list(map(infer_encoding, tokens)) == [*ENCODINGS, None, None, None]


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert secret_report(spark, empty_corpus).collect() == []
