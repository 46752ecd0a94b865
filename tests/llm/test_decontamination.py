import re

import pyarrow as pa

from erario.llm import decontamination, sql
from erario.llm.decontamination import (
    benchmark_matches,
    drop_contaminated,
    find_leaked_passages,
    search_shard,
)
from erario.llm.reports import contamination_report
from erario.llm.suffix_array import SuffixArray
from tests.builders import make_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_edge_case_rows,
    split_on_ascii_whitespace,
    make_random_words,
    sha256,
    text_of,
    write_corpus,
)
from tests.support import assert_same_table, collect_sorted_rows, run_sql

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = make_random_words(30, "question")
BENCHMARK = [
    (10, text_of(QUESTION)),
    *[(9, "What's É?")] * 2,
    (11, "?!"),
    (12, None),
    (None, "unnamed item"),
]
ROWS = [
    (1, text_of(["before"], QUESTION[5:19], ["between"], QUESTION[20:])),
    (2, text_of(QUESTION[:9])),
    (3, text_of(QUESTION[9:18])),
    (4, "WHAT_s\nÉ, what s é; what's É"),
    (5, "An unnamed item."),
    (6, "what s"),
]


def test_finds_maximal_matches_and_offsets_across_shards_and_blocks(spark):
    docs = documents(
        spark, [*ROWS, ROWS[0], (None, "what s É"), *make_edge_case_rows()]
    )
    matches = benchmark_matches(
        docs,
        make_df(spark, BENCHMARK_SCHEMA, BENCHMARK),
        shard_bytes=300,
        block_bytes=200,
    )
    assert collect_sorted_rows(matches.drop("text_hash")) == [
        (None, 0, 3, 9, 0),
        (1, 1, 14, 10, 5),
        (1, 16, 10, 10, 20),
        (4, 0, 3, 9, 0),
        (4, 6, 3, 9, 0),
        (5, 1, 2, None, 0),
    ]


def test_report_matches_sql_on_edge_cases_and_repetitive_texts(spark, tmp_path):
    *_, long_row = edge_cases = make_edge_case_rows()
    benchmark = [
        *BENCHMARK,
        (2, "ha " * 40),
        (100, text_of(split_on_ascii_whitespace(long_row[1])[20_000:20_500])),
    ]
    folder = write_corpus(
        tmp_path,
        [*ROWS, (7, "Ha! " * 90 + "what s É"), *edge_cases[:3], *edge_cases[-2:]],
        benchmark,
    )
    assert_same_table(
        contamination_report(spark, folder).toArrow(),
        run_sql(sql.BENCHMARK_OVERLAP_SQL, folder),
    )


def _reference_contamination(doc_id, text, benchmark):
    def tokenize(raw_text):
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))
        )

    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in benchmark
        if tokenize(item_text)
    ):
        size = min(len(item_words), 10)
        ngrams = {
            item_words[start : start + size]
            for start in range(len(item_words) - size + 1)
        }
        for start in (
            start
            for start in range(len(words))
            if words[start : start + size] in ngrams
        ):
            matched_positions.update(range(start, start + size))
            matched_item_ids.add(str(item_id))
    return (
        doc_id,
        len(words),
        len(matched_positions),
        len(matched_item_ids),
        sha256(",".join(sorted(matched_item_ids))),
        bool(matched_positions),
    )


def test_report_matches_naive_ngram_search_and_repeats_merge_into_one_passage(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(decontamination, "BENCHMARK_BLOCK_BYTES", 100)
    benchmark = [*BENCHMARK[:-1], (2, "ha " * 300), (3, "ho ha " * 7)]
    rows = [*ROWS, (7, "Ha! " * 100_000), (8, "ha ho " * 9 + "ha " * 11), (9, None)]
    report = contamination_report(spark, write_corpus(tmp_path, rows, benchmark))
    assert collect_sorted_rows(report.drop("longest_match")) == [
        _reference_contamination(*row, benchmark) for row in rows
    ]
    passages = find_leaked_passages(
        documents(spark, rows[6:7]), make_df(spark, BENCHMARK_SCHEMA, benchmark)
    )
    assert collect_sorted_rows(passages.drop("text_hash")) == [(7, 0, 100_000, 2, 300)]


def test_shard_is_indexed_once_for_all_benchmark_blocks(monkeypatch):
    index_calls = []
    monkeypatch.setattr(
        decontamination,
        "SuffixArray",
        lambda tokens: index_calls.append(tokens) or SuffixArray(tokens),
    )
    shard = pa.record_batch(
        {"doc_id": [1], "text_hash": [0], "text": ["one two three"]}
    )
    blocks = (
        pa.record_batch({"item_id": [n], "text": [text]})
        for n, text in enumerate(["two", "four", "three"])
    )
    assert [
        matches["start"].tolist() for matches in search_shard(shard, blocks, 10, True)
    ] == [[1], [], [2]]
    assert len(index_calls) == 1


def test_drops_contaminated_rows_and_preserves_clean_rows(spark):
    clean_rows = [ROWS[1], (1, "same id, other text"), *make_edge_case_rows()]
    docs = documents(spark, [*clean_rows, ROWS[0], ROWS[0], (None, "what s É")])
    assert collect_sorted_rows(
        drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, BENCHMARK))
    ) == collect_sorted_rows(documents(spark, clean_rows))
    assert collect_sorted_rows(
        drop_contaminated(docs, make_df(spark, BENCHMARK_SCHEMA, []))
    ) == collect_sorted_rows(docs)
