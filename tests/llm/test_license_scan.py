import random
import re

from erario.llm import staging
from erario.llm.license_scan import find_licenses
from erario.llm.license_templates import NOTICES, Template
from erario.llm.reports import license_report
from tests.llm.corpora import (
    ascii_lower,
    documents,
    sort_rows,
    make_edge_case_rows,
    make_random_words,
    read_sample_rows,
    text_of,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

LICENSE_BY_PHRASE = {
    ("cc", "by"): "cc-by",
    ("general", "public", "license"): "gpl",
    ("all", "rights", "reserved"): "reserved",
}


def _reference_phrase_matches(text):
    words = tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))
    label_by_pos = {
        n: label
        for p, label in LICENSE_BY_PHRASE.items()
        for n in range(len(words))
        if words[n : n + len(p)] == p
    }
    labels = ",".join(sorted(set(label_by_pos.values())))
    return (
        len(words),
        len(label_by_pos),
        min(label_by_pos, default=None),
        max(label_by_pos, default=None),
        labels,
    )


def test_finds_all_occurrences_of_base_phrases(spark, sample_dir, tmp_path):
    texts = [
        "CC-BY cc_by\nCc.bY",
        "cc cc by by",
        "all rights",
        "public license",
        "ácc by",
    ]
    texts.append("ALL rights reserved " * 3000)
    rows = [
        *read_sample_rows(sample_dir),
        *make_edge_case_rows(),
        *enumerate(texts, -9),
        *[(None, "cc by")] * 2,
        (None, "a cc by"),
    ]
    report = license_report(spark, write_corpus(tmp_path, rows)).collect()
    assert sort_rows(row[:6] for row in report) == sort_rows(
        (doc_id, *_reference_phrase_matches(text)) for doc_id, text in rows
    )
    assert all(
        set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        for row in report
    )
    assert all(row.score == bool(row.labels) for row in report)


def test_edited_notice_matches_are_merged_across_diagonals_and_verified(spark):
    notice = make_random_words(30, "notice")
    texts = {
        "exact": (["x"] * 4, notice, ["y"]),
        "longer": (
            ["x"],
            notice[:10],
            ["one", "two"],
            notice[10:20],
            ["three"],
            notice[20:],
        ),
        "shorter": (notice[:10], notice[12:20], notice[22:], ["y"]),
        "cut off": (notice[3:28],),
        "twice": (notice, notice[:15], ["changed"], notice[16:]),
        "half": (notice[:15], make_random_words(15, "other")),
        "reordered": (notice[15:], notice[:15]),
    }
    docs = documents(
        spark, [(n, text_of(*parts)) for n, parts in enumerate(texts.values())]
    )
    actual = (
        find_licenses(docs, [Template("made-up", text_of(notice), 0.8)])
        .sort("doc_id")
        .collect()
    )
    spans = [
        [(m.start, m.stop, round(30 * (1 - m.similarity))) for m in row.matches]
        for row in actual
    ]
    assert dict(zip(texts, spans)) == {
        "exact": [(4, 34, 0)],
        "longer": [(1, 34, 3)],
        "shorter": [(0, 26, 4)],
        "cut off": [(0, 25, 5)],
        "twice": [(0, 30, 0), (30, 60, 1)],
        "half": [],
        "reordered": [],
    }


def test_detects_every_standard_notice_with_inserted_word(spark):
    rows = [
        (n, "# " + notice.text.replace(" the ", " the said ", 1))
        for n, notice in enumerate(NOTICES)
    ]
    for row in find_licenses(documents(spark, rows)).collect():
        assert [match.label for match in row.matches if match.similarity < 1] == [
            NOTICES[row.doc_id].label
        ]


def test_restrictive_license_is_not_classified_as_permissive(spark, tmp_path):
    cases = {
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": (
            "cc-by-nc-nd",
            "cc-by-nc-nd",
        ),
        "Creative Commons Attribution Share-Alike, or Creative Commons Attribution": (
            "cc-by,cc-by-sa",
        )
        * 2,
        "Under CC BY-NC-ND 4.0": ("cc-by,cc-by-nc-nd", "cc-by-nc-nd"),
        "// SPDX-License-Identifier: Apache-2.0": ("apache-2.0", "apache-2.0"),
        "# SPDX-License-Identifier: GPL-3.0-only": ("gpl", "gpl"),
        'license = "GPL-3.0-only"': ("gpl", "gpl"),
        "GNU Lesser General Public License": ("gpl,lgpl", "lgpl"),
    }
    report = license_report(spark, write_corpus(tmp_path, list(enumerate(cases))))
    assert [
        row[1:] for row in collect_sorted_rows(report, "doc_id", "labels", "licenses")
    ] == list(cases.values())


def _min_substring_edit_distance(notice, words):
    """Return the minimum word-level edit distance between `notice` and any contiguous span of `words`."""
    row = [0] * (len(words) + 1)
    for notice_word in notice:
        prev_row, row = row, [row[0] + 1]
        for pos, word in enumerate(words):
            row.append(
                min(
                    prev_row[pos] + (word != notice_word),
                    prev_row[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def test_similarity_matches_substring_edit_distance_without_shuffling_text(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    notice = make_random_words(30, "notice")
    plans = []
    write_table = staging.write_table
    monkeypatch.setattr(
        staging,
        "write_table",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_table(*args),
    )

    def mutate_notice(edit_rate):
        variants = (
            rng.choice([[], ["x"], [word, "x"]]) if rng.random() < edit_rate else [word]
            for word in notice
        )
        return [
            *make_random_words(rng.randrange(9), edit_rate),
            *sum(variants, []),
            *make_random_words(rng.randrange(9), -edit_rate),
        ]

    texts = [mutate_notice(n / 1000) for n in range(300)]
    docs = spark.read.parquet(
        f"{write_corpus(tmp_path, list(enumerate(map(text_of, texts))))}/documents.parquet"
    )
    matches_df = find_licenses(docs, [Template("made-up", text_of(notice), 0.8)])
    expected = [
        (
            n,
            (
                edits
                if (edits := _min_substring_edit_distance(notice, words)) <= 6
                else None
            ),
        )
        for n, words in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            matches_df.selectExpr(
                "doc_id", "round(30 * (1 - array_max(matches.similarity)))"
            )
        )
        == expected
    )
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", "".join([*plans, get_physical_plan(matches_df)])
    )
    assert shuffle_inputs and not re.search(r"\b(text|words)#", "".join(shuffle_inputs))


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert license_report(spark, empty_corpus).collect() == []
