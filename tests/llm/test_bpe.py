import json
import random
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from erario.llm import bpe
from erario.llm.reports import default_tokenizer, token_round_trip
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    sort_rows,
    make_edge_case_rows,
    read_sample_rows,
    sha256,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\u00a0\u180e\u2028\u3000\u200b.,!?'<|1٣é😀中\u0301\U0001e4d0\U00031350\x00",
    *("  ", "\n\n", " the", "word", "'s", "'ll", "...", "<|endoftext|>", "2024"),
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@pytest.mark.parametrize("frequent_words", [0, 40])
def test_encode_matches_tokenizer_for_frequent_and_rare_words(
    spark, tokenizer, frequent_words
):
    rng = random.Random(frequent_words)
    long_runs = [
        (1, fragment * 50_000) for fragment in ("x", " ", "\U00020000a", "1😀")
    ]
    rows = [
        *make_edge_case_rows(),
        *long_runs,
        *((n, "".join(rng.choices(FRAGMENTS, k=25))) for n in range(2, 1500)),
    ]
    expected = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        bpe.encode(documents(spark, rows), default_tokenizer(), frequent_words)
    ) == sort_rows(expected)


def test_word_table_has_unique_words_with_counts_and_token_ids(spark, tokenizer):
    docs = documents(
        spark, [(1, "one two two<|endoftext|>three"), (2, "one two, né"), (3, None)]
    )
    counts = {"one": 2, " two": 2, " two<|endoftext|>three": 1, ",": 1, " né": 1}
    expected = {
        word: (n, tokenizer.encode(word, add_special_tokens=False).ids)
        for word, n in counts.items()
    }
    table = bpe.build_word_table(docs, default_tokenizer()).collect()
    assert len(table) == len(counts)
    assert {row["word"]: (row["count"], row["ids"]) for row in table} == expected


def test_rare_words_are_encoded_once_per_duplicate_row_across_partitions(
    scattered_spark, tokenizer
):
    rows = (
        [(7, "same rare words, same id")] * 40
        + [(None, "no id")] * 3
        + [(7, "the id again")]
    )
    encoded = bpe.encode(
        documents(scattered_spark, rows).repartition(6),
        default_tokenizer(),
        frequent_words=1,
    )
    expected = [
        (doc_id, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(encoded) == sort_rows(expected)


def test_encoded_result_does_not_rescan_source_files(spark, tmp_path):
    documents(spark, [(1, "a few words")]).write.parquet(
        source := str(tmp_path / "texts")
    )
    files = bpe.encode(spark.read.parquet(source), default_tokenizer()).inputFiles()
    assert files and not any(source in name for name in files)


def test_decode_matches_tokenizer_including_invalid_sequences(spark, tokenizer):
    rng = random.Random(1)
    id_lists = [
        [],
        [50256, 0],
        [99_999, 5],
        list(range(50257)),
        *(rng.choices(range(256), k=9) for _ in range(300)),
    ]
    df = make_df(
        spark,
        "n int, ids array<int>",
        list(enumerate([*id_lists, None, [None, -1, 0]])),
    )
    expected = [
        *(tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists),
        None,
        "!",
    ]
    assert collect_sorted_rows(
        df.select("n", bpe.decode(spark, "ids", default_tokenizer()))
    ) == list(enumerate(expected))


def test_sample_round_trip_is_lossless(spark, tokenizer, sample_dir):
    encoded = (
        (doc_id, text, tokenizer.encode(text, add_special_tokens=False).ids)
        for doc_id, text in read_sample_rows(sample_dir)
    )
    expected = [
        (doc_id, len(ids), sha256(struct.pack(f"<{len(ids)}I", *ids)), sha256(text))
        for doc_id, text, ids in encoded
    ]
    assert collect_sorted_rows(token_round_trip(spark, sample_dir)) == sort_rows(
        expected
    )


def test_rejects_tokenizer_that_adds_prefix_space(tmp_path):
    definition = json.loads(Path(default_tokenizer()).read_text(encoding="utf-8"))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="prefix space"):
        bpe.read_tokenizer_definition(str(tmp_path / "spaced.json"))


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert token_round_trip(spark, empty_corpus).collect() == []
