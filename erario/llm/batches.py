"""NumPy and Arrow helpers for processing bounded-size chunks inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

Columns = Mapping[str, Iterable]

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def sizes_to_offsets(sizes: Iterable[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given sizes, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into a single array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def bounded_slices(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices whose total size, excluding the last element, is less than ``budget``."""
    slice_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // budget, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*slice_starts.tolist(), len(sizes)])
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the stable ``argsort`` of non-negative integers.

    When each key and its index can be packed into one int64, sorting the packed values is several times faster.
    """
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    packed = np.left_shift(keys, index_bits, dtype=np.int64)
    packed |= np.arange(len(keys))
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Lower the session's Arrow batch size limit from 64 MB to 6 MB, unless it is already configured.

    The executor and its Python worker hold several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "6m")


def _make_batch_converter(
    spark: SparkSession, schema: StructType
) -> Callable[[Iterable[Columns]], Iterator[pa.RecordBatch]]:
    """Return a function that converts column mappings to record batches of ``schema``. Missing columns are null."""
    limit_arrow_batch_size(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(schema, prefers_large_types=use_large_types)

    def to_record_batches(results: Iterable[Columns]) -> Iterator[pa.RecordBatch]:
        for columns in results:
            arrays_by_name = {
                field.name: pa.array(columns[field.name], field.type)
                for field in arrow_schema
                if field.name in columns
            }
            if num_rows := max(map(len, arrays_by_name.values())):
                arrays = [
                    (
                        arrays_by_name[field.name]
                        if field.name in arrays_by_name
                        else pa.nulls(num_rows, field.type)
                    )
                    for field in arrow_schema
                ]
                yield pa.record_batch(arrays, schema=arrow_schema)

    return to_record_batches


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields mappings of column names to values."""
    schema = StructType.fromDDL(schema_ddl)
    to_record_batches = _make_batch_converter(df.sparkSession, schema)
    return df.mapInArrow(lambda batches: to_record_batches(func(batches)), schema)


def _split_batches_by_key(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for batch in batches:
        key_values = np.stack([batch[name].to_numpy() for name in keys], axis=1)
        boundaries = np.flatnonzero((key_values[1:] != key_values[:-1]).any(axis=1)) + 1
        for start, stop in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield tuple(key_values[start].tolist()), batch[start:stop]


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to each group's integer key and batches, sorted by ``order``, without materialising the group."""

    def process_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for key, keyed_batches in groupby(
            _split_batches_by_key(batches, keys), itemgetter(0)
        ):
            yield from func(key, map(itemgetter(1), keyed_batches))

    return map_batches(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema_ddl,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches by row into chunks of about ``size`` bytes. Column ``by`` holds each row's data or byte count."""
    for batch in batches:
        row_sizes = (
            batch[by]
            if pa.types.is_integer(batch[by].type)
            else pc.binary_length(batch[by])
        )
        for chunk_slice in bounded_slices(row_sizes.to_numpy(), size):
            yield pa.concat_batches([batch[chunk_slice]])


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema_ddl: str,
    by: str = "text",
    size: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to each chunk from ``iter_chunks``, so its memory use is independent of Spark's batch size."""
    return map_batches(
        df, lambda batches: map(func, iter_chunks(batches, by, size)), schema_ddl
    )
