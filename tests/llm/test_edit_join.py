"""Test the edit-distance join on synthetic lines and misspellings."""

import random

import duckdb
import pytest

from erario.llm.edit_join import BLOCK_CHARACTERS, find_cross_group_links
from erario.llm.staging import workspace
from tests.builders import make_df
from tests.llm.corpora import groups_of, make_random_words, text_of


def _make_near_threshold_lines():
    rng, lines = random.Random(1), set()
    for size in (1, 4, 5, 10, 31, 64, 65, 130, 200, 420, 700):
        for seed, replacements in enumerate((["x"], [""], ["{}x"], ["x", "", "{}x"])):
            for n_edits in (size // 5, size // 5 + 1, size // 4, size // 4 + 1):
                line = text_of(make_random_words(size, (size, seed, n_edits))).replace(
                    "é", "z"
                )[:size]
                edited = list(line)
                for pos in rng.choice(
                    [range(n_edits), rng.sample(range(size), n_edits)]
                ):
                    edited[pos] = rng.choice(replacements).format(edited[pos])
                lines |= {line, "".join(edited)}
    return sorted(lines)


@pytest.mark.parametrize("block_size", [8000, BLOCK_CHARACTERS])
def test_connected_components_match_all_pairs_levenshtein(spark, block_size):
    lines = _make_near_threshold_lines()
    query = """WITH t AS (SELECT unnest(?) AS s) SELECT a.s, b.s FROM t a, t b WHERE CASE
        WHEN len(b.s) BETWEEN len(a.s) / 2 AND len(a.s) THEN 5 * levenshtein(a.s, b.s) <= len(a.s) END"""
    similar_pairs = set(map(frozenset, duckdb.execute(query, [lines]).fetchall()))
    # DuckDB measures edit distance in bytes, so only the Spark input includes the non-ASCII character.
    df = make_df(
        spark,
        "group long, line string",
        [(n, line.replace("z", "😀")) for n, line in enumerate(lines)],
    )
    with workspace(spark) as stage:
        links = find_cross_group_links(df, 0.8, stage, block_size).collect()
    linked_pairs = {frozenset(lines[group_id] for group_id in link) for link in links}
    expected = groups_of(lines, lambda *pair: frozenset(pair) in similar_pairs)
    assert (
        50
        < sum(len(component) > 1 for component in expected.values())
        < len(lines) - 50
    )
    assert groups_of(lines, lambda *pair: frozenset(pair) in linked_pairs) == expected
