"""Compress embeddings by product quantisation (Jegou et al., 2011), trained with incremental Lloyd iterations.

Each vector is split into subvectors (``parts``), and each subvector is replaced by the index of the nearest
centroid (``entries``) in the codebook for its position. Rows keep their assignments and exact distances between
iterations. If a subvector's centroid hasn't moved, no other unchanged centroid can be closer, so only the moved
centroids are checked against the stored distance. All other subvectors are compared with their full codebook.

Training and encoding use integer arithmetic, so the result doesn't depend on partitioning. Only the codebooks,
whose size is independent of the row count, are collected to the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import files
from erario.llm.staging import Stage, keep, workspace

_MAX_CODEBOOK_ENTRIES = 256
_ASSIGNMENT_SCHEMA = "struct<entries: array<int>, distances: array<long>>"


@dataclass(frozen=True)
class CompressedVectors:
    """Encoded ``rows`` and their ``codebooks``, indexed by (subvector, centroid, component) in units of ``1 / scale``."""

    rows: DataFrame
    codebooks: np.ndarray
    scale: int

    def decoded(self, code: Column) -> Column:
        """Reconstruct a vector from its code, with each component at the midpoint of its quantisation step."""
        centroids_json = json.dumps(((self.codebooks + 0.5) / self.scale).tolist())
        centroids = F.parse_json(F.lit(centroids_json)).cast(
            "array<array<array<double>>>"
        )

        def lookup_centroid(codebook: Column, part_index: Column) -> Column:
            return codebook[
                F.conv(F.hex(F.substring(code, part_index + 1, 1)), 16, 10).cast("int")
            ]

        return F.flatten(F.transform(centroids, lookup_centroid))

    def save(self, folder: str) -> None:
        """Write the rows and codebooks to a new folder. The codebooks are written last and mark it as complete."""
        self.rows.write.parquet(f"{folder}/rows")
        payload = {
            "scale": self.scale,
            "shape": self.codebooks.shape,
            "components": self.codebooks.ravel().tolist(),
        }
        files.create_text_file(
            self.rows.sparkSession, f"{folder}/codebooks.json", json.dumps(payload)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> CompressedVectors:
        """Load the rows and codebooks written by ``save``."""
        payload = json.loads(files.read_text(spark, f"{folder}/codebooks.json"))
        codebooks = np.array(payload["components"], np.int64).reshape(payload["shape"])
        return cls(spark.read.parquet(f"{folder}/rows"), codebooks, payload["scale"])


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and squared distance of each subvector's nearest centroid. Ties go to the lowest index."""
    distances = parts @ (-2 * entries.T)
    distances += (entries * entries).sum(axis=1)
    nearest = distances.argmin(axis=1)
    return nearest, distances[np.arange(len(parts)), nearest] + (parts * parts).sum(
        axis=1
    )


def reassign(
    parts: np.ndarray,
    entries: np.ndarray,
    moved: np.ndarray,
    assigned: np.ndarray,
    distances: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Incrementally update a ``nearest_entries`` result after the centroids flagged in ``moved`` have changed."""
    assigned = assigned.copy()
    distances = distances.copy()
    stale_rows = np.flatnonzero(moved[assigned])
    cached_rows = np.flatnonzero(~moved[assigned])
    assigned[stale_rows], distances[stale_rows] = nearest_entries(
        parts[stale_rows], entries
    )
    if len(moved_indices := np.flatnonzero(moved)):
        candidates, new_distances = nearest_entries(
            parts[cached_rows], entries[moved_indices]
        )
        candidates = moved_indices[candidates]
        old_distances = distances[cached_rows]
        is_better = (new_distances < old_distances) | (
            (new_distances == old_distances) & (candidates < assigned[cached_rows])
        )
        assigned[cached_rows[is_better]], distances[cached_rows[is_better]] = (
            candidates[is_better],
            new_distances[is_better],
        )
    return assigned, distances


def _update_assignments(
    rows: DataFrame, codebooks: np.ndarray, moved: np.ndarray
) -> DataFrame:
    """Update each row's ``assignment`` to match the current codebooks."""
    n_parts, _, subvector_dim = codebooks.shape

    def reshape_by_part(lists: pa.Array, *shape: int) -> np.ndarray:
        return (
            lists.flatten()
            .to_numpy()
            .reshape(len(lists), n_parts, *shape)
            .swapaxes(0, 1)
        )

    def assign(vectors: pa.Array, entries: pa.Array, distances: pa.Array) -> pa.Array:
        results = map(
            reassign,
            reshape_by_part(vectors, subvector_dim),
            codebooks,
            moved,
            reshape_by_part(entries),
            reshape_by_part(distances),
        )
        offsets = np.arange(len(vectors) + 1) * n_parts
        fields = [
            pa.ListArray.from_arrays(offsets, np.stack(field, axis=1).ravel())
            for field in zip(*results)
        ]
        return pa.StructArray.from_arrays(fields, ["entries", "distances"])

    assignment = F.arrow_udf(assign, _ASSIGNMENT_SCHEMA)(
        "vector", "assignment.entries", "assignment.distances"
    )
    return rows.withColumn("assignment", assignment)


def _compute_centroids(rows: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Recompute each centroid as the mean of its subvectors, rounded down. Empty clusters keep their centroid."""
    subvector_dim = codebooks.shape[2]
    components = rows.select(
        "assignment.entries", F.posexplode("vector").alias("position", "value")
    )
    entry = F.expr(f"entries[position div {subvector_dim}]").alias("entry")
    sums = components.groupBy("position", entry).agg(F.sum("value"), F.count("*"))
    centroids = codebooks.copy()
    for position, entry, total, count in sums.collect():
        centroids[position // subvector_dim, entry, position % subvector_dim] = (
            total // count
        )
    return centroids


def _quantise_vectors(
    vectors: DataFrame, scale: int, n_parts: int, carry: Sequence[str]
) -> DataFrame:
    """Keep finite vectors and quantise them to integers, or to null if they don't split evenly or could overflow."""
    values = F.col("embedding").cast("array<double>")
    rows = vectors.select(
        F.struct("vec_id", *carry).alias("row"), values.alias("values")
    )
    # Spark orders NaN above infinity, so the magnitude check also rejects NaN.
    magnitude = F.greatest(F.array_max("values"), -F.array_min("values"), F.lit(0.0))
    size = F.array_size("values")
    is_finite = (F.array_size(F.array_compact("values")) == size) & (
        magnitude < math.inf
    )
    is_encodable = (
        (size > 0)
        & (size % n_parts == 0)
        & (F.pow(2 * (magnitude * scale + 1), 2) * size < 2.0**63)
    )
    vector = F.when(
        is_encodable, F.transform("values", lambda value: F.floor(value * scale))
    )
    return rows.filter(is_finite).select("row", vector.alias("vector"))


def _train_and_encode(
    quantised: DataFrame, codebooks: np.ndarray, rounds: int, scale: int, stage: Stage
) -> CompressedVectors:
    """Train the codebooks for ``rounds`` iterations, then encode the vectors whose dimension matches them."""
    n_parts, _, subvector_dim = codebooks.shape
    has_expected_dim = F.array_size("vector").eqNullSafe(n_parts * subvector_dim)
    rows = quantised.filter(has_expected_dim)
    invalid_rows = quantised.filter(~has_expected_dim)
    # Mark all centroids as moved so the first pass compares every subvector with its full codebook.
    moved = np.ones(codebooks.shape[:2], bool)
    zeros = F.array_repeat(F.lit(0), n_parts)
    rows = rows.withColumn(
        "assignment", F.struct(zeros, zeros).cast(_ASSIGNMENT_SCHEMA)
    )
    for _ in range(rounds):
        rows = stage(_update_assignments(rows, codebooks, moved))
        previous_codebooks = codebooks
        codebooks = _compute_centroids(rows, codebooks)
        moved = (codebooks != previous_codebooks).any(axis=2)

    hex_bytes = F.transform(
        "assignment.entries", lambda entry: F.lpad(F.hex(entry), 2, "0")
    )
    error = F.aggregate(
        "assignment.distances", F.lit(0).cast("long"), lambda acc, x: acc + x
    )
    result_columns = {"code": F.unhex(F.array_join(hex_bytes, "")), "error": error}
    encoded = (
        _update_assignments(rows, codebooks, moved)
        .withColumns(result_columns)
        .select("row", *result_columns)
    )
    encoded = keep(
        encoded.unionByName(invalid_rows.select("row"), allowMissingColumns=True),
        "vector-codes",
    )
    row = (
        F.col("row").withField("code", F.col("code")).withField("error", F.col("error"))
    )
    return CompressedVectors(
        encoded.select(row.alias("row")).select("row.*"), codebooks, scale
    )


def compress_vectors(
    vectors: DataFrame,
    n_parts: int = 16,
    n_entries: int = 64,
    rounds: int = 2,
    scale: int = 256,
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Train codebooks on all rows of a table with ``vec_id`` and ``embedding`` columns, and encode every row.

    Each component ``x`` is quantised to ``floor(scale * x)``. The codebooks are initialised from the ``n_entries``
    rows with the smallest ids, or from all rows if there are fewer; null ids sort last, and equal ids are ordered
    by vector. Ties between equidistant centroids go to the lowest index. Input rows are not deduplicated.

    The output has ``vec_id``, the passthrough columns in ``carry``, a ``code`` of one byte per subvector, and its
    squared ``error``. Other columns are never read. A row is dropped if its vector is null or has a null or
    non-finite component. It is kept with a null code and error, and excluded from training, if its vector is empty,
    can't be split evenly, doesn't have the most common dimension, or could overflow 64-bit distances. Empty input
    produces no rows and empty codebooks.
    """
    if n_parts < 1 or rounds < 0 or not 1 <= n_entries <= _MAX_CODEBOOK_ENTRIES:
        raise ValueError(
            f"there must be at least one part, and 1 to {_MAX_CODEBOOK_ENTRIES} entries"
        )
    with workspace(vectors.sparkSession) as stage:
        quantised = stage(_quantise_vectors(vectors, scale, n_parts, carry))
        size = F.array_size("vector")
        dimension = (
            quantised.agg(F.mode(size, deterministic=True)).first()[0] or n_parts
        )
        rows = quantised.filter(size == dimension)
        seeds = (
            rows.orderBy(F.asc_nulls_last("row.vec_id"), "vector")
            .limit(n_entries)
            .select("vector")
            .collect()
        )
        codebooks = (
            np.array(seeds, np.int64)
            .reshape(len(seeds), n_parts, dimension // n_parts)
            .swapaxes(0, 1)
        )
        return _train_and_encode(quantised, codebooks, rounds, scale, stage)


def compress_with_codebooks(
    trained: CompressedVectors,
    vectors: DataFrame,
    rounds: int = 0,
    carry: Sequence[str] = (),
) -> CompressedVectors:
    """Like ``compress_vectors``, but start from the codebooks and scale of a previous result.

    With ``rounds=0`` the codebooks are unchanged, so the new codes can be stored alongside existing ones. Otherwise
    training continues on these vectors, which invalidates existing codes. Vectors of a different dimension get a
    null code. Raises ``ValueError`` if the codebooks are empty, as they are after training on an empty table.
    """
    if rounds < 0 or not trained.codebooks.size:
        raise ValueError(
            "the codebooks must have entries, and the rounds can't be negative"
        )
    with workspace(vectors.sparkSession) as stage:
        quantised = stage(
            _quantise_vectors(vectors, trained.scale, len(trained.codebooks), carry)
        )
        return _train_and_encode(
            quantised, trained.codebooks, rounds, trained.scale, stage
        )
