import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from erario.llm import pigeonhole
from erario.llm.pigeonhole import HOT_BUCKET_THRESHOLD, build_bucket_shards, meetings
from erario.llm.sparse_simhash import compute_line_fingerprints
from tests.builders import make_df
from tests.llm.corpora import make_random_words, text_of
from tests.support import collect_sorted_rows


def _replace_random_words(words, edit_rate, rng):
    return text_of(
        word if rng.random() > edit_rate else make_random_words(1, rng.random())[0]
        for word in words
    )


def _get_bucket_members(lines):
    """Return the (row index, sketch) pairs in each bucket."""
    buckets = defaultdict(list)
    for batch in compute_line_fingerprints(pa.array(lines), 0.8):
        for row, blocks, quorum, sketch in zip(
            batch.rows.tolist(), batch.blocks, batch.quorum, batch.sketches()
        ):
            for block_idx in np.flatnonzero(quorum):
                buckets[batch.scale, block_idx, blocks[block_idx]].append(
                    (row, int.from_bytes(sketch.tobytes()))
                )
    return list(buckets.values())


def test_fingerprint_bits_are_balanced_and_hamming_distance_grows_with_edit_rate():
    rng = random.Random(1)
    originals = [make_random_words(55, n) for n in range(200)]

    def compute_bits(edit_rate, transform=str):
        (batch,) = compute_line_fingerprints(
            pa.array(
                transform(_replace_random_words(words, edit_rate, rng))
                for words in originals
            ),
            1,
        )
        return np.unpackbits(batch.blocks.view(np.uint8))

    distances = [
        (compute_bits(0) != compute_bits(edit_rate)).mean()
        for edit_rate in (0.02, 0.1, 0.3, 1)
    ]
    assert distances == sorted(distances)
    assert distances[1] < 0.25
    unrelated_distance = (compute_bits(0) != compute_bits(0, str.upper)).mean()
    assert (compute_bits(0).mean(), unrelated_distance) == pytest.approx(
        (0.5, 0.5), abs=0.03
    )


@pytest.mark.parametrize("crowd", [3, 1000])
def test_candidates_are_close_pairs_in_small_buckets_and_members_of_hot_buckets(
    spark, monkeypatch, crowd
):
    rng = random.Random(2)
    originals = [make_random_words(1 + n % 60, n) for n in range(300)]
    lines = [
        *map(text_of, originals),
        *(
            _replace_random_words(words, n % 5 / 8, rng)
            for n, words in enumerate(originals)
        ),
    ]
    lines += [_replace_random_words(originals[-1], 0.05, rng) for _ in range(100)]
    pairs, hot_bucket_members = [], []
    for members in _get_bucket_members(lines):
        if len(members) >= crowd:
            hot_bucket_members += [(row,) for row, _ in members]
        else:
            pairs += [
                (a, b)
                for (a, left), (b, right) in combinations(members, 2)
                if (left ^ right).bit_count() <= 30
            ]

    monkeypatch.setattr(pigeonhole, "MEMBERS_PER_SHARD", 500)
    lines_df = make_df(
        spark, "line_id long, line string", list(enumerate(lines))
    ).repartition(3)
    actual = collect_sorted_rows(
        meetings(lines_df, 0.8, 30, per_shard=3000, crowd=crowd),
        "line_id",
        "other_line_id",
    )
    assert len(pairs) > 1000
    assert [row for row in actual if row[1] is not None] == sorted(pairs)
    assert [row[:1] for row in actual if row[1] is None] == sorted(hot_bucket_members)


def test_hot_bucket_stays_distributed_and_keeps_all_members(spark):
    n_rows = 8_000
    n_tasks = 8
    line = text_of(make_random_words(30, 1))
    n_buckets = len(_get_bucket_members([line]))
    skewed_df = (
        spark.range(n_rows, numPartitions=n_tasks)
        .toDF("line_id")
        .withColumn("line", F.lit(line))
    )
    member_counts = dict(
        build_bucket_shards(skewed_df, 0.8, 1)
        .groupBy("surplus")
        .agg(F.sum(F.length("members") / 28))
        .collect()
    )
    assert member_counts.pop(0) == n_tasks * HOT_BUCKET_THRESHOLD * n_buckets
    assert (
        list(member_counts.values())
        == [(n_rows / n_tasks - HOT_BUCKET_THRESHOLD) * n_buckets] * n_tasks
    )
    assert meetings(skewed_df, 0.8, 1).count() == n_rows * n_buckets
