import random

import pytest

from erario.llm.substring_dedup import drop_duplicate_spans, duplicate_spans
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    split_on_ascii_whitespace,
    make_random_words,
    text_of,
)
from tests.support import collect_sorted_rows


def _find_repeated_positions(rows, window):
    """Return each document's word positions covered by windows that also occur in a document with a lower ID.

    Documents with no such windows are omitted.
    """
    tokenized_docs = sorted(
        {
            (doc_id, tuple(split_on_ascii_whitespace(text)))
            for doc_id, text in rows
            if doc_id is not None
        }
    )
    first_doc_ids, positions_by_doc = {}, []
    for doc_id, words in tokenized_docs:
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_doc_ids.setdefault(words[start : start + window], doc_id) < doc_id
        ]
        if duplicate_starts:
            positions_by_doc.append(
                (
                    doc_id,
                    sorted(
                        {start + n for start in duplicate_starts for n in range(window)}
                    ),
                )
            )
    return sorted(positions_by_doc)


@pytest.mark.parametrize(("window", "block_windows"), [(50, 1024), (7, 16)])
def test_spans_cover_exactly_the_windows_seen_in_earlier_documents(
    spark, window, block_windows
):
    rng = random.Random(window)
    sources = [
        make_random_words(400, "source"),
        ["a"] * 200,
        ["a", "b"] * 100,
        rng.choices("ab", k=400),
    ]
    rows = make_edge_case_rows()
    for doc_id in rng.sample(range(1, 200), 80):
        words = []
        for source in rng.choices(sources, k=4):
            start = rng.randrange(150)
            words += source[
                start : start + rng.choice([window - 1, window, window + 1, 3 * window])
            ]
        rows.append((doc_id, text_of(words)))
    long_text = split_on_ascii_whitespace(rows[9][1])
    rows += [
        (9500, text_of(long_text[1000:2100], ["break"], long_text[-window:])),
        (None, text_of(sources[0])),
    ]
    actual = duplicate_spans(documents(spark, rows), window, block_windows).collect()
    assert all(
        span.stop < next_span.start
        for row in actual
        for span, next_span in zip(row.spans, row.spans[1:])
    )
    covered_positions = [
        (row.doc_id, [n for span in row.spans for n in range(*span)]) for row in actual
    ]
    assert sorted(covered_positions) == _find_repeated_positions(rows, window)


def test_drop_duplicate_spans_preserves_remaining_text_and_other_columns(spark):
    rows = [
        (1, "a b c a b c", "en"),
        (2, "  x\ta  b\nc y\n\nz "),
        (3, "b c a"),
        (4, "A b c"),
    ]
    rows += [(5, None), (None, "a b c")]
    expected = [rows[0], (2, "  x\ty\n\nz "), (3, ""), *rows[3:]]
    assert collect_sorted_rows(
        drop_duplicate_spans(documents(spark, rows), window=3)
    ) == collect_sorted_rows(documents(spark, expected))
