import random
import re
import string
from collections import Counter
from itertools import combinations, groupby
from operator import itemgetter

import duckdb
import pytest

from erario.llm import line_dedup, staging
from erario.llm.crowds import find_hot_bucket_links, assign_tiles
from erario.llm.edit_similarity import is_within_edit_distance
from erario.llm.line_dedup import (
    LineSimilarity,
    drop_repeated_lines,
    find_repeated_lines,
)
from erario.llm.reports import line_dedup_report
from erario.llm.staging import workspace
from tests.builders import make_df
from tests.llm.corpora import (
    documents,
    groups_of,
    sort_rows,
    make_edge_case_rows,
    make_random_words,
    read_sample_rows,
    text_of,
    write_corpus,
)
from tests.support import get_physical_plan, collect_sorted_rows


def _normalize_line(line):
    cleaned = re.sub(
        f"[{re.escape(string.punctuation)}\u00a0\u2028]",
        " ",
        re.sub("[0-9]", "0", line.lower()),
    )
    return b" ".join(cleaned.encode().split()).decode()


def _brute_force_line_dedup(rows):
    """Return each row's deduplicated text and the groups of similar normalized lines, comparing all pairs."""
    occurrences = {
        (n, pos, _normalize_line(line))
        for n, text in rows
        if n and text
        for pos, line in enumerate(text.split("\n"))
    }
    lines = sorted({line for *_, line in occurrences if line})

    def is_similar(left, right):
        if not is_within_edit_distance(left, right, max(len(left), len(right)) // 4):
            return False
        # DuckDB's levenshtein counts bytes, so replace the vocabulary's only non-ASCII letter with an unused ASCII one.
        ascii_pair = [line.replace("é", "z") for line in (left, right)]
        return 5 * duckdb.execute("SELECT levenshtein(?, ?)", ascii_pair).fetchone()[
            0
        ] <= max(len(left), len(right))

    groups = groups_of(lines, is_similar)
    first_occurrences = {
        min(entry for entry in occurrences if entry[2] in group)
        for group in groups.values()
    }

    def deduplicate_text(n, text):
        indexed_lines = enumerate(text.split("\n"))
        return "\n".join(
            s
            for pos, s in indexed_lines
            if not n
            or not _normalize_line(s)
            or (n, pos, _normalize_line(s)) in first_occurrences
        )

    return [(n, deduplicate_text(n, text or "")) for n, text in rows], groups


def test_line_dedup_matches_brute_force(spark, tmp_path):
    rng = random.Random(1)
    rows = make_edge_case_rows()
    originals = [make_random_words(size, size) for size in (25, 60, 120)]
    for doc_id in range(1, 61):
        lines = [make_random_words(12, doc_id), []]
        for words in map(list, rng.sample(originals, 2)):
            words[rng.randrange(len(words))] = rng.choice(["one", "other", "third"])
            # A rotated line keeps most of its fingerprint but fails the edit distance check, breaking transitive links.
            rotation = len(words) // 2 if rng.random() < 0.4 else 0
            lines.append(words[rotation:] + words[:rotation])
        rows.append((doc_id, "\n".join(map(text_of, lines))))
    expected, groups = _brute_force_line_dedup(rows)
    assert max(map(len, groups.values())) > 15
    assert collect_sorted_rows(
        line_dedup_report(spark, write_corpus(tmp_path, rows)), "doc_id", "text"
    ) == sort_rows(expected)

    exhaustive_df = drop_repeated_lines(
        documents(spark, rows), LineSimilarity(exhaustive=True)
    )
    assert collect_sorted_rows(
        exhaustive_df.fillna({"text": ""}), "doc_id", "text"
    ) == sort_rows(expected)


def test_fingerprint_search_reaches_90_percent_recall_without_cross_join(
    spark, sample_dir, monkeypatch
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    plans = []
    write_table = staging.write_table

    def find_duplicate_positions(**options):
        return {
            (row[0], i)
            for row in find_repeated_lines(docs, LineSimilarity(**options)).collect()
            for i in row[2]
        }

    occurrences = [
        (n, pos, line)
        for n, text in read_sample_rows(sample_dir)
        for pos, line in enumerate(text.split("\n"))
    ]
    first_occurrences = set(
        {
            _normalize_line(line): (n, pos)
            for n, pos, line in sorted(occurrences, reverse=True)
        }.values()
    )
    ground_truth = find_duplicate_positions(exhaustive=True)
    monkeypatch.setattr(
        staging,
        "write_table",
        lambda *args: plans.append(get_physical_plan(args[0])) or write_table(*args),
    )
    actual = find_duplicate_positions()
    assert ground_truth - first_occurrences <= actual <= ground_truth
    assert (
        len(actual & first_occurrences)
        >= 0.9 * len(ground_truth & first_occurrences)
        > 100
    )
    assert plans and not re.search("Cartesian|NestedLoop", "".join(plans))

    find_candidates = line_dedup.meetings
    monkeypatch.setattr(
        line_dedup, "meetings", lambda *args: find_candidates(*args).limit(0)
    )
    assert find_duplicate_positions() == ground_truth - first_occurrences


def test_deduplicates_large_clusters_and_long_or_repetitive_lines(scattered_spark):
    rng = random.Random(3)
    base_words = make_random_words(30, "centre")
    long_words = make_random_words(12_000, "long")
    cluster = [
        [w if rng.random() < 0.97 else f"w{'x' * (n % 7)}{w[:3]}" for w in base_words]
        for n in range(900)
    ]
    edited = [word if pos % 40 else "other" for pos, word in enumerate(long_words)]
    originals = [
        base_words,
        long_words,
        ["buy", "cheap", "pills"] * 3000,
        ["日本語の文章をここに書いておきます"],
    ]
    variants = [
        *cluster,
        edited,
        ["buy", "cheap", "pills"] * 2900,
        ["日本語の文章をここに書いておきました"],
    ]
    rows = list(enumerate(map(text_of, originals + variants)))
    deduped_df = drop_repeated_lines(
        documents(scattered_spark, rows), drop_emptied=True
    )
    assert collect_sorted_rows(deduped_df, "doc_id") == [(0,), (1,), (2,), (3,)]


def test_exhaustive_search_finds_similar_lines_regardless_of_fingerprint_distance(
    spark,
):
    # The synthetic misspellings change every word in a line.
    originals = [
        make_random_words(size, size) for size in (1, 3, 8, 12, 20, 40, 86, 200)
    ]
    misspelt = [[f"{word}x" for word in words] for words in originals]
    reworded = [["other", *words[1:]] for words in originals[2:]]
    rows = [
        (n, "\n".join(map(text_of, lines)))
        for n, lines in enumerate([originals, misspelt, reworded], 1)
    ]
    deduped_df = drop_repeated_lines(
        documents(spark, rows), LineSimilarity(exhaustive=True), drop_emptied=True
    )
    assert collect_sorted_rows(deduped_df, "doc_id", "text") == rows[:1]


def test_hot_bucket_is_split_into_small_tiles_covering_all_cross_group_pairs(spark):
    groups_by_bucket = {
        1: [7] * 90 + [3] * 70 + [9] * 40 + [4],
        2: [7] * 200,
        3: [1, 2],
    }
    assignments = [
        (bucket, group)
        for bucket, groups in groups_by_bucket.items()
        for group in groups
    ]
    members = [(line_id, *assignment) for line_id, assignment in enumerate(assignments)]
    with workspace(spark) as stage:
        actual = assign_tiles(
            make_df(spark, "line_id long, bucket long, group long", members),
            stage,
            side=10,
        ).collect()
    tiles = [
        list(rows)
        for _, rows in groupby(
            sorted(actual, key=itemgetter("tile")), itemgetter("tile")
        )
    ]
    candidate_pairs = [
        (a, b) for rows in tiles for a in rows if a.stray for b in rows if not b.stray
    ]
    expected = {
        frozenset((a[0], b[0]))
        for a, b in combinations(members, 2)
        if a[1] == b[1] and a[2] != b[2]
    }
    assert {
        frozenset((a.line_id, b.line_id))
        for a, b in candidate_pairs
        if a.group != b.group
    } == expected
    assert (
        max(Counter(a.tile for a, _ in candidate_pairs).values())
        < 400
        < len(expected) / 30
    )


def test_hot_bucket_links_produce_same_groups_as_brute_force(spark):
    rng = random.Random(4)
    lines = ["".join(rng.choices("ab", k=rng.randint(13, 15))) for _ in range(90)]
    buckets = [set(rng.sample(range(4), 2)) for _ in lines]
    members = [
        (n, bucket, max(n, 20), 0, 0)
        for n in range(len(lines))
        for bucket in buckets[n]
    ]
    members = make_df(
        spark,
        "line_id long, bucket long, group long, sketch_0 long, sketch_1 long",
        members,
    )
    with workspace(spark) as stage:
        links_df = find_hot_bucket_links(
            members,
            make_df(spark, "line_id long, line string", enumerate(lines)),
            0.85,
            0,
            stage,
            9,
        )
        actual = set(map(frozenset, links_df.collect()))
    candidate_pairs = (
        (a, b) for a, b in combinations(range(len(lines)), 2) if buckets[a] & buckets[b]
    )
    max_edits = [len(line) * 3 // 20 for line in lines]
    similar_pairs = [
        (a, b)
        for a, b in candidate_pairs
        if is_within_edit_distance(lines[a], lines[b], max(max_edits[a], max_edits[b]))
    ]
    expected = {frozenset((max(a, 20), max(b, 20))) for a, b in similar_pairs}
    groups = groups_of(range(20, 90), lambda *pair: frozenset(pair) in expected)
    assert 5 < len(set(map(frozenset, groups.values()))) < 65
    assert groups_of(range(20, 90), lambda *pair: frozenset(pair) in actual) == groups


def test_keeps_first_occurrence_and_preserves_other_columns(spark):
    rows = [
        (2, "Page 17 of 30\n\n---\nOwn words\nown words!\n"),
        (1, "PAGE 03 – of 30.\n---", "en", "a", 19),
        (3, "page 99 of 99\n "),
        (None, "Own words"),
        (4, None),
        (5, ""),
    ]
    expected = documents(spark, [(2, "\n---\nOwn words\n"), rows[1], *rows[3:]])
    assert collect_sorted_rows(
        drop_repeated_lines(documents(spark, rows), drop_emptied=True)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize("options", [{"min_similarity": 0}, {"max_bit_share": 2}])
def test_rejects_out_of_range_thresholds(options):
    with pytest.raises(ValueError):
        LineSimilarity(**options)


def test_empty_corpus_returns_empty_report(spark, empty_corpus):
    assert line_dedup_report(spark, empty_corpus).collect() == []
