import math
import random
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from erario.llm import vector_codes
from erario.llm.reports import vector_code_report
from erario.llm.vector_codes import (
    CompressedVectors,
    compress_with_codebooks,
    compress_vectors,
    nearest_entries,
    reassign,
)
from tests.builders import make_df
from tests.llm.corpora import sort_rows, sha256, write_corpus
from tests.support import collect_sorted_rows

VECTORS_SCHEMA = "vec_id long, embedding array<float>, label int"


def _reference_kmeans(rows):
    """Compute the expected report by running brute-force k-means on each subspace, using Python integers."""
    rows = [
        row
        for row in rows
        if row[1] is not None
        and all(x is not None and math.isfinite(x) for x in row[1])
    ]
    rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    ]
    rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    subvector_dim, codes, errors, components = (
        len(rows[0][1]) // 16,
        [""] * len(rows),
        [0] * len(rows),
        [],
    )
    for offset in range(0, 16 * subvector_dim, subvector_dim):
        subvectors = [vector[offset : offset + subvector_dim] for _, vector, _ in rows]
        centroids = subvectors[:64]
        for is_last in (False, False, True):
            assignments = [
                min(
                    (sum((a - b) ** 2 for a, b in zip(v, c)), n)
                    for n, c in enumerate(centroids)
                )
                for v in subvectors
            ]
            for cluster_id in () if is_last else {n for _, n in assignments}:
                members = [
                    subvector
                    for subvector, (_, n) in zip(subvectors, assignments)
                    if n == cluster_id
                ]
                centroids[cluster_id] = [
                    sum(values) // len(members) for values in zip(*members)
                ]
        codes = [
            f"{code}{cluster_id:02x}"
            for code, (_, cluster_id) in zip(codes, assignments)
        ]
        errors = [error + distance for error, (distance, _) in zip(errors, assignments)]
        components += [value for centroid in centroids for value in centroid]
    error_by_label = Counter()
    digest = sha256(",".join(map(str, components)))
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += error
    return sort_rows(
        (row[0], code, error, error_by_label[row[2]], digest)
        for row, code, error in zip(rows, codes, errors)
    )


def test_sample_matches_reference_kmeans(spark, sample_dir):
    rows = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_dir}/embeddings.parquet").to_pylist()
    ]
    assert collect_sorted_rows(
        vector_code_report(spark, sample_dir)
    ) == _reference_kmeans(rows)


def test_ties_duplicates_and_invalid_vectors_match_reference_kmeans(
    scattered_spark, tmp_path
):
    rng = random.Random(1)
    rows = [
        (
            n % 190,
            [rng.randint(-9, 9) / 512 for _ in range(32)],
            rng.choice([1, 2, None]),
        )
        for n in range(200)
    ]
    rows += [rows[0], rows[0], (None, rows[1][1], 1), (-1, None, 1)]
    rows += [
        (-2, [invalid_value] + [0.0] * 31, 2)
        for invalid_value in (None, math.nan, math.inf, -math.inf)
    ]
    assert collect_sorted_rows(
        vector_code_report(scattered_spark, write_corpus(tmp_path, embeddings=rows))
    ) == _reference_kmeans(rows)


@given(st.integers(0, 2**32 - 1), st.floats(0, 1))
def test_incremental_reassignment_matches_full_scan(seed, update_probability):
    rng = np.random.default_rng(seed)
    subvectors = rng.integers(-2, 3, (60, 2))
    old_centroids = rng.integers(-2, 3, (9, 2))
    new_centroids = np.where(
        rng.random((9, 1)) < update_probability,
        rng.integers(-2, 3, (9, 2)),
        old_centroids,
    )
    actual = reassign(
        subvectors,
        new_centroids,
        (new_centroids != old_centroids).any(axis=1),
        *nearest_entries(subvectors, old_centroids),
    )
    assert np.array_equal(actual, nearest_entries(subvectors, new_centroids))


def test_subvectors_with_unchanged_centroid_are_compared_only_to_updated_centroids(
    monkeypatch,
):
    subvectors = np.array([[0], [1], [10], [21]])
    old_centroids = np.array([[0], [10], [20]])
    new_centroids = np.array([[0], [10], [21]])
    assignments = nearest_entries(subvectors, old_centroids)
    scan_sizes = []

    def spy_nearest_entries(scanned_subvectors, centroids):
        scan_sizes.append((len(scanned_subvectors), len(centroids)))
        return nearest_entries(scanned_subvectors, centroids)

    monkeypatch.setattr(vector_codes, "nearest_entries", spy_nearest_entries)
    reassign(subvectors, new_centroids, np.array([False, False, True]), *assignments)
    assert scan_sizes == [(1, 3), (3, 1)]


def test_invalid_vectors_get_null_codes_and_valid_codes_decode(spark):
    valid_rows = [(1, [0.5, -0.5, 0.25, 0.0]), (2, [0.0, 0.0, -1.0, 1.0])]
    invalid_rows = [(3, []), (4, [1.0] * 3), (5, [1.0] * 40_000), (6, [1e30] * 4)]
    conflicting_columns = {
        name: F.lit(name) for name in ("row", "vector", "values", "assignment", "code")
    }
    vectors = make_df(spark, VECTORS_SCHEMA, valid_rows + invalid_rows).withColumns(
        conflicting_columns
    )
    compressed = compress_vectors(vectors, n_parts=2, scale=4, carry=["vector", "row"])
    assert compressed.rows.columns == ["vec_id", "vector", "row", "code", "error"]
    assert collect_sorted_rows(
        compressed.rows.select(
            "vec_id", F.hex("code"), "error", compressed.decoded(F.col("code"))
        )
    ) == [
        (1, "0000", 0, [0.625, -0.375, 0.375, 0.125]),
        (2, "0101", 0, [0.125, 0.125, -0.875, 1.125]),
        *((vec_id, None, None, None) for vec_id, _ in invalid_rows),
    ]


def test_saved_codebooks_encode_consistently_and_support_resumed_training(
    spark, tmp_path
):
    rng = random.Random(2)
    rows = [(n, [rng.randint(-40, 40) / 64 for _ in range(4)]) for n in range(120)]
    vectors = make_df(spark, VECTORS_SCHEMA, rows)
    compress_vectors(vectors, n_parts=2, n_entries=5, rounds=1).save(
        f"{tmp_path}/codes"
    )
    trained = CompressedVectors.load(spark, f"{tmp_path}/codes")

    encoded = compress_with_codebooks(
        trained,
        make_df(spark, VECTORS_SCHEMA, [*rows[100:], (500, [0.5] * 6), (501, None)]),
    )
    assert np.array_equal(encoded.codebooks, trained.codebooks)
    assert collect_sorted_rows(encoded.rows) == [
        *collect_sorted_rows(trained.rows)[100:],
        (500, None, None),
    ]
    assert (
        collect_sorted_rows(
            compress_with_codebooks(trained, make_df(spark, VECTORS_SCHEMA, [])).rows
        )
        == []
    )

    resumed = compress_with_codebooks(trained, vectors, rounds=1)
    uninterrupted = compress_vectors(vectors, n_parts=2, n_entries=5)
    assert np.array_equal(resumed.codebooks, uninterrupted.codebooks)
    assert (
        collect_sorted_rows(resumed.rows)
        == collect_sorted_rows(uninterrupted.rows)
        != collect_sorted_rows(trained.rows)
    )


def test_encoding_with_empty_codebooks_raises(spark, tmp_path):
    compress_vectors(make_df(spark, VECTORS_SCHEMA, []), rounds=0).save(
        f"{tmp_path}/codes"
    )
    with pytest.raises(ValueError, match="must have entries"):
        compress_with_codebooks(
            CompressedVectors.load(spark, f"{tmp_path}/codes"),
            make_df(spark, VECTORS_SCHEMA, []),
        )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    report = vector_code_report(spark, empty_corpus)
    assert report.columns == [
        "vec_id",
        "code",
        "error",
        "label_error",
        "codebooks_sha256",
    ]
    assert collect_sorted_rows(report) == []
