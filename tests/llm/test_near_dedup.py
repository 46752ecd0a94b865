import random
from itertools import combinations

import pytest
import xxhash

from erario.llm.linking import find_connected_components
from erario.llm.near_dedup import find_close_fingerprint_pairs, drop_near_duplicates
from erario.llm.reports import near_duplicate_report
from tests.builders import make_df
from tests.llm.corpora import (
    ascii_lower,
    documents,
    groups_of,
    sort_rows,
    make_edge_case_rows,
    split_on_ascii_whitespace,
    make_random_words,
    text_of,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows


def _reference_simhash(text):
    words = split_on_ascii_whitespace(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        format(xxhash.xxh64_intdigest(shingle.encode(), 42), "064b")
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)) or "0",
        2,
    )


def test_near_duplicate_groups_match_brute_force(spark, tmp_path):
    words = make_random_words(600, "drift")
    rows = [(1, "One"), (2, " oNE\n"), (3, "É b"), (4, "é b"), *make_edge_case_rows()]
    for step in range(60):
        words[step * 9] = "changed"
        rows.append((100 - step, text_of(words)))
    fingerprints = [(doc_id, _reference_simhash(text)) for doc_id, text in rows]
    groups = groups_of(
        (value for _, value in fingerprints),
        lambda left, right: (left ^ right).bit_count() <= 2,
    )
    expected = [
        (
            doc_id,
            f"{value:016x}",
            min(
                (n for n, other in fingerprints if other in groups[value] and n),
                default=None,
            ),
        )
        for doc_id, value in fingerprints
    ]
    assert any(
        (a ^ b).bit_count() > 2
        for group in groups.values()
        for a, b in combinations(group, 2)
    )
    assert collect_sorted_rows(
        near_duplicate_report(spark, write_corpus(tmp_path, rows))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(2, 2), (1, 4), (3, 8), (4, 16)]
)
def test_grid_join_finds_all_pairs_within_hamming_distance(
    spark, distance, segment_bits
):
    rng = random.Random(distance)
    base_values = [0, 2**64 - 1, 2**63, rng.getrandbits(64)]
    bits = [0, 1, 2, 17, 31, 32, 40, 61, 62, 63]
    unsigned = {
        base ^ sum(1 << bit for bit in rng.sample(bits, n % 5))
        for base in base_values
        for n in range(50)
    }
    values = sorted(
        int.from_bytes(value.to_bytes(8), signed=True) for value in unsigned
    )
    pairs_df = find_close_fingerprint_pairs(
        make_df(spark, "fingerprint long", list(zip(values))), distance, segment_bits
    )
    assert collect_sorted_rows(pairs_df) == [
        (a, b)
        for a, b in combinations(values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]


def test_grid_join_reuses_shuffle_exchange_for_both_sides(spark, tmp_path):
    make_df(spark, "fingerprint long", [(0,), (3,), (-1,)]).write.parquet(
        f"{tmp_path}/prints"
    )
    pairs_df = find_close_fingerprint_pairs(spark.read.parquet(f"{tmp_path}/prints"))
    assert collect_sorted_rows(pairs_df) == [(0, 3)]
    final_plan = get_physical_plan(pairs_df).partition("== Initial Plan ==")[0]
    assert (
        final_plan.count("Generate") == 1
        and "ReusedExchange" in final_plan
        and "Broadcast" not in final_plan
    )


def test_connected_components_are_merged_across_tasks(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges_df = make_df(
        spark,
        "one long, other long",
        [*zip(chain, chain[1:]), (50, 51), (51, 50), (60, 60)],
    )
    assert collect_sorted_rows(
        find_connected_components(edges_df, links_per_task=15)
    ) == [*((node, -20) for node in range(-19, 20)), (51, 50)]


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = text_of(make_random_words(50, "copied"))
    rows = [
        (5, text),
        (2, text.replace(" ", "\n")),
        (None, text),
        (7, "alone"),
        (7, "alone"),
        (8, None),
        (9, ""),
    ]
    docs = documents(spark, [*rows, (None, "no id")])
    expected = docs.filter("doc_id IN (2, 7, 8) OR text = 'no id'").distinct()
    assert collect_sorted_rows(drop_near_duplicates(docs)) == collect_sorted_rows(
        expected
    )


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert near_duplicate_report(spark, empty_corpus).collect() == []
