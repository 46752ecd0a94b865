import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from erario.llm.fill_in_middle import (
    FimConfig,
    fill_in_middle,
    index_boundaries,
    apply_fim_transform,
    restore_original_text,
)
from erario.llm.rank_index import last_rank, offset_at, predicted_offset
from erario.llm.reports import infilling_round_trip
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    make_random_words,
    read_sample_rows,
    sha256,
    text_of,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows

EDGE_CASE_TEXTS = [
    "x",
    " x",
    "x ",
    "  ",
    "a<P>b c",
    "a <M",
    "< S> <",
    "é 😀 \t𝄞 \r\n",
    "a " * 300 + "b" * 5000 + " c" * 300,
]
ROWS = [
    *make_edge_case_rows(),
    *((n, EDGE_CASE_TEXTS[n % len(EDGE_CASE_TEXTS)]) for n in range(-20, 120)),
    (2**62, text_of(make_random_words(900, 1))),
]


def _reference_tokenize(text):
    return re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text or "")


def _reference_fill_in_middle(doc_id, text):
    text, tokens, digest = text or "", _reference_tokenize(text), sha256(f"42:{doc_id}")
    first_split_draw, second_split_draw, fim_draw, spm_draw = (
        int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)
    )
    if doc_id is None or not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 50:
        return doc_id, len(tokens), "plain", None, None, sha256(text), sha256(text)
    start, stop = sorted(
        draw % (len(tokens) + 1) for draw in (first_split_draw, second_split_draw)
    )
    prefix, middle, suffix = map(
        "".join, (tokens[:start], tokens[start:stop], tokens[stop:])
    )
    form, prompt = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if spm_draw % 100 < 80
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return (
        doc_id,
        len(tokens),
        form,
        len(prefix),
        len(middle),
        sha256(f"{prompt}<M>{middle}"),
        sha256(text),
    )


def test_report_matches_reference_implementation(spark, tmp_path, sample_dir):
    rows = [*ROWS, *read_sample_rows(sample_dir)]
    actual = collect_sorted_rows(
        infilling_round_trip(spark, write_corpus(tmp_path, rows))
    )
    assert actual == sort_rows(_reference_fill_in_middle(*row) for row in rows)
    assert {row[2] for row in actual} == {"plain", "psm", "spm"}


@pytest.mark.parametrize("max_error", [0, 5, 127])
def test_predicted_offsets_are_within_max_error_and_corrected_offsets_are_exact(
    spark, max_error
):
    texts = [*EDGE_CASE_TEXTS, "", text_of(make_random_words(1500, 2))]
    indexed = index_boundaries(documents(spark, list(enumerate(texts))), max_error)
    index = F.col("boundaries")
    ranks = F.sequence(F.lit(0), last_rank(index))
    exact = F.transform(ranks, lambda rank: offset_at(index, rank))
    predicted = F.transform(ranks, lambda rank: predicted_offset(index, rank))
    for text, offsets, predictions in indexed.select(
        "text", exact, predicted
    ).collect():
        assert offsets == list(
            accumulate(map(len, _reference_tokenize(text)), initial=0)
        )
        assert (
            max(
                abs(offset - prediction)
                for offset, prediction in zip(offsets, predictions)
            )
            <= max_error
        )


def test_boundary_index_uses_few_segments_for_prose(spark):
    index = index_boundaries(
        documents(spark, [(1, text_of(make_random_words(20_000, 3)))])
    ).first()["boundaries"]
    assert len(index["residuals"]) == 20_001
    assert len(index["ranks"]) < 100


def test_boundary_index_supports_custom_seed_and_markers_without_shuffle(
    spark, tmp_path
):
    docs = spark.read.parquet(f"{write_corpus(tmp_path, ROWS)}/documents.parquet")
    config = FimConfig(7, 100, 0, "<|prefix|>", "<|suffix|>", "<|middle|>")
    examples = apply_fim_transform(index_boundaries(docs), config)
    assert "Exchange" not in get_physical_plan(examples)
    original = restore_original_text(F.col("text"), F.col("form"), config)
    expected = [
        (doc_id, "psm" if text and doc_id is not None else "plain", text or "")
        for doc_id, text in ROWS
    ]
    assert collect_sorted_rows(
        examples.select("doc_id", "form", original)
    ) == sort_rows(expected)


def test_handles_column_name_collisions_empty_texts_and_empty_corpus(
    spark, empty_corpus
):
    expected = [(1, 0, "plain", None, None, ""), (2, 0, "plain", None, None, "")]
    assert (
        collect_sorted_rows(fill_in_middle(documents(spark, [(1, None), (2, "")])))
        == expected
    )
    assert collect_sorted_rows(infilling_round_trip(spark, empty_corpus)) == []


@pytest.mark.parametrize("marker", ["<S>", "S", "##", "> <", ""])
def test_rejects_ambiguous_markers(marker):
    with pytest.raises(ValueError):
        FimConfig(prefix_marker=marker)
