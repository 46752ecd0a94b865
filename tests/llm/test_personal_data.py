"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.identifiers import KINDS, find_known_identifiers
from erario.llm.personal_data import (
    BootstrapConfig,
    Lexicon,
    bootstrap_lexicon,
    find_personal_data,
    redact_personal_data,
    scan_mentions,
)
from erario.llm.reports import personal_data_report
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
    write_corpus,
)
from tests.support import collect_sorted_rows


def luhn(text):
    digits = [int(digit) for digit in reversed(re.sub(r"\D", "", text))]
    doubled = "".join(str(digit * (1 + pos % 2)) for pos, digit in enumerate(digits))
    return 13 <= len(digits) <= 19 and sum(map(int, doubled)) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", luhn),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda text: 9 <= len(re.sub(r"\D", "", text)) <= 15,
    ),
}


def _reference_pii_search(text):
    matches = (
        (kind, match)
        for kind, (pattern, _) in PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
    )
    return [
        (kind, *match.span())
        for kind, match in matches
        if PII_PATTERNS[kind][1](match[0])
    ]


def make_bootstrapping_corpus():
    """Build a corpus with three phone contexts: one learned from seeds, one from its matches, and one mostly noise."""
    texts = [f"Please call us at +1 (200) 555-{n:04} today." for n in range(300)]
    texts += [
        f"Or call us at 555-1{n:03} soon.\nOur hotline: 555 1{n:03}" for n in range(40)
    ]
    texts += [
        "Our hotline: (21) 555-0199",
        "Scribbled 21 555 0199 somewhere",
        "Just call us at ABC-12345 now",
    ]
    texts += [
        f"See order number {n}"
        for n in [*range(700_000, 700_020), *(f"+1 200 555 {n:04}" for n in range(9))]
    ]
    texts += [f"write to user{n}@example.com please" for n in range(30)] + [
        "write to nobody@intranet please"
    ]
    return list(enumerate(texts))


def discovered(spans_df, rows):
    texts = dict(rows)
    spans = (
        (texts[row["doc_id"]], span)
        for row in spans_df.collect()
        for span in row["spans"]
    )
    return {
        (span["kind"], text[span["start"] : span["stop"]])
        for text, span in spans
        if span["discovered"]
    }


@settings(max_examples=1500, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                *"ab@@..-_+ (é",
                "0",
                "1",
                "25",
                "256",
                "1.2.",
                "a.b",
                "4111 1111 ",
                "11111111",
            ]
        )
    )
)
def test_linear_time_search_matches_reference_regexes(parts):
    assert find_known_identifiers("".join(parts)) == _reference_pii_search(
        "".join(parts)
    )


def test_report_includes_all_seed_matches(spark, tmp_path, sample_dir):
    edge_case_text = "😀 a@b.c_d@e.f @x.y@z.w 1.2.3.4.5.6.7.8 1.2.3.256 +4111 1111 1111 1111 +1 (200) 555-0100 0001.2.3.4"
    rows = [*make_edge_case_rows(), (-1, edge_case_text), *read_sample_rows(sample_dir)]

    def make_expected_row(doc_id, text):
        spans = _reference_pii_search(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        return (
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in KINDS),
            sha256(serialized),
            serialized,
            0,
        )

    assert collect_sorted_rows(
        personal_data_report(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(make_expected_row(*r) for r in rows)


def test_bootstrapping_expands_by_one_pattern_hop_per_iteration(scattered_spark):
    rows = make_bootstrapping_corpus()
    docs = documents(scattered_spark, rows)
    first_hop = {("phone", f"555{sep}1{n:03}") for n in range(40) for sep in "- "} | {
        ("email", "nobody@intranet")
    }
    assert (
        discovered(find_personal_data(docs, BootstrapConfig(iterations=1)), rows)
        == first_hop
    )
    assert discovered(find_personal_data(docs), rows) == first_hop | {
        ("phone", "(21) 555-0199"),
        ("phone", "21 555 0199"),
    }


def test_confidence_scores_match_reference(spark):
    mentions_df = scan_mentions(documents(spark, make_bootstrapping_corpus()))
    mentions = [mention for row in mentions_df.collect() for mention in row["mentions"]]
    seeds = {
        mention["instance"]: (1.0, mention["kind"])
        for mention in mentions
        if mention["kind"]
    }
    instances_by_pattern, learned = {}, {}
    for mention in mentions:
        for pattern in mention["patterns"]:
            instances_by_pattern.setdefault(pattern, set()).add(mention["instance"])
    for _ in range(3):
        labeled, accepted_patterns, learned = learned | seeds, {}, {}
        for pattern, instances in instances_by_pattern.items():
            votes, n = [
                labeled[instance] for instance in instances & labeled.keys()
            ], len(instances)
            precision, kind = max(
                (sum(weight for weight, label in votes if label == kind) / n, kind)
                for kind in KINDS
            )
            confidence = (
                precision
                + 2 / n
                - 2 * (precision * (1 - precision) / n + 1 / n**2) ** 0.5
            ) / (1 + 4 / n)
            if confidence >= 0.6:
                accepted_patterns[pattern] = (confidence, kind)
                learned |= {
                    key: max(learned.get(key, (0, "")), (confidence, kind))
                    for key in instances - seeds.keys()
                }

    lexicon = bootstrap_lexicon(mentions_df)
    for table, expected in (
        (lexicon.patterns, accepted_patterns),
        (lexicon.instances, learned),
    ):
        assert {
            row[0]: (pytest.approx(row["confidence"]), row["kind"])
            for row in table.collect()
        } == expected
    assert accepted_patterns["call us at <number>"][1] == "phone"


def test_saved_lexicon_finds_unseen_identifiers_in_batch_too_small_to_bootstrap(
    spark, tmp_path
):
    bootstrap_lexicon(
        scan_mentions(documents(spark, make_bootstrapping_corpus()))
    ).save(f"{tmp_path}/lexicon")
    lexicon = Lexicon.load(spark, f"{tmp_path}/lexicon")
    texts = [
        "Do call us at 555-7777 or a@example.com",
        "Noted 5557777",
        "Noted 5551003",
        "See order number 812345",
    ]
    rows = [*enumerate(texts), (0, texts[0]), *make_edge_case_rows()]
    docs = documents(spark, rows)
    assert discovered(find_personal_data(docs), rows) == set()

    redacted = [
        "Do call us at <PHONE> or <EMAIL>",
        "Noted <PHONE>",
        "Noted <PHONE>",
        texts[3],
    ]
    expected = sort_rows(
        [*enumerate(redacted), (0, redacted[0]), *make_edge_case_rows()]
    )
    assert (
        collect_sorted_rows(
            redact_personal_data(docs, lexicon=lexicon), "doc_id", "text"
        )
        == expected
    )
    assert (
        collect_sorted_rows(find_personal_data(documents(spark, []), lexicon=lexicon))
        == []
    )


def test_duplicates_of_single_seed_yield_no_new_identifiers(spark):
    rows = [
        *((n, "call us at +1 200 555 0100") for n in range(200)),
        (200, "call us at 555-0199"),
    ]
    assert discovered(find_personal_data(documents(spark, rows)), rows) == set()


def test_redaction_replaces_spans_and_preserves_other_data(spark):
    pii_text = "é a@example.com, +1.200.55.100 99 and 4111-1111-1111-1111."
    docs = documents(
        spark, [*make_edge_case_rows(), (1, pii_text), (1, pii_text), (None, pii_text)]
    )
    redacted_df = redact_personal_data(docs)
    assert redacted_df.columns == docs.columns
    expected = [
        *make_edge_case_rows(),
        *((doc_id, "é <EMAIL>, <PHONE> and <CARD>.") for doc_id in (1, 1, None)),
    ]
    assert collect_sorted_rows(redacted_df, "doc_id", "text") == sort_rows(expected)


def test_scans_long_repetitive_text_in_linear_time(spark):
    texts = [
        "a" * 400_000 + "@",
        "1" * 400_000,
        "1." * 9 + "1" * 9_000,
        "a." * 200_000 + " 1",
        "1 " * 200_000 + "1x",
    ]
    start = time.perf_counter()
    assert scan_mentions(documents(spark, list(enumerate(texts)))).count() == len(texts)
    assert time.perf_counter() - start < 60


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert collect_sorted_rows(personal_data_report(spark, empty_corpus)) == []
