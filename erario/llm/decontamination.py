"""Find benchmark passages in training documents using suffix arrays of the training text.

Each task splits its documents into shards, builds a suffix array over each shard's words, and
binary-searches it for every suffix of every benchmark item. The documents are read and indexed once,
without a shuffle. For each shard, the benchmark is streamed from the shared folder in blocks of
bounded size, so neither the driver nor a task has to hold all of it in memory.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A to Z lowercased.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario import files
from erario.llm.batches import Columns, iter_chunks, map_batches, sizes_to_offsets
from erario.llm.documents import KEY, select_keyed_texts, anti_join_documents
from erario.llm.staging import keep, locate_in_task, write_table
from erario.llm.suffix_array import SuffixArray
from erario.llm.words import LOWERCASE_ALPHANUMERIC_TRANSLATION, split_words
from erario.scratch import get_scratch_root

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_NO_WORD = -1
_ITEMS_PER_READ = 1 << 14


def _read_benchmark_blocks(
    paths: Sequence[str], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    for filesystem, path in map(locate_in_task, paths):
        with pq.ParquetFile(path, filesystem=filesystem) as parquet_file:
            for row_group in range(parquet_file.num_row_groups):
                batches = parquet_file.iter_batches(
                    _ITEMS_PER_READ, [row_group], use_threads=False
                )
                yield from iter_chunks(batches, "text", block_bytes)


def _resolve_text_positions(
    positions: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each position to a text index and an offset within that text, assuming one separator after each text."""
    starts = sizes_to_offsets(sizes + 1)
    text_indices = np.searchsorted(starts, positions, side="right") - 1
    return text_indices, positions - starts[text_indices]


def _merge_overlapping_matches(
    items: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge each item's overlapping matches. Return each span's first match index, length and longest match length."""
    starts = items * (1 << 40) + starts
    order = np.argsort(starts)
    starts, max_stops = starts[order], np.maximum.accumulate((starts + lengths)[order])
    first_indices = np.flatnonzero(starts >= np.append(0, max_stops)[:-1])
    stops, max_lengths = (
        np.maximum.reduceat(values, first_indices)
        for values in (max_stops, lengths[order])
    )
    return order[first_indices], stops - starts[first_indices], max_lengths


def search_shard(
    shard: pa.RecordBatch, blocks: Iterable[pa.RecordBatch], window: int, merge: bool
) -> Iterator[Columns]:
    """Index a shard of documents once, then yield its matches or merged passages for each benchmark block."""
    words, doc_sizes = split_words(shard["text"], LOWERCASE_ALPHANUMERIC_TRANSLATION)
    encoded_words = words.dictionary_encode()
    separators = len(encoded_words.dictionary) + np.arange(len(doc_sizes))
    suffix_array = SuffixArray(
        np.insert(encoded_words.indices.to_numpy(), np.cumsum(doc_sizes), separators)
    )

    for block in blocks:
        item_words, item_sizes = split_words(
            block["text"], LOWERCASE_ALPHANUMERIC_TRANSLATION
        )
        item_codes = (
            pc.index_in(item_words, encoded_words.dictionary)
            .fill_null(_NO_WORD)
            .to_numpy()
        )
        query = np.insert(item_codes, np.cumsum(item_sizes), _NO_WORD)
        min_lengths = np.repeat(item_sizes.clip(1, window), item_sizes + 1)
        query_positions, shard_positions, lengths = suffix_array.maximal_matches(
            query, min_lengths
        )
        item_indices, item_starts = _resolve_text_positions(query_positions, item_sizes)
        matches = {"length": lengths, "item_start": item_starts}
        if merge:
            first_indices, lengths, max_lengths = _merge_overlapping_matches(
                item_indices, shard_positions, lengths
            )
            item_indices = item_indices[first_indices]
            shard_positions = shard_positions[first_indices]
            matches = {"length": lengths, "longest_match": max_lengths}
        doc_indices, starts = _resolve_text_positions(shard_positions, doc_sizes)
        matches |= {"start": starts, "item_id": block["item_id"].take(item_indices)}
        yield matches | {name: shard[name].take(doc_indices) for name in KEY}


def _search_benchmark(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    merge: bool,
    shard_bytes: int,
    block_bytes: int,
) -> DataFrame:
    if window < 1:
        raise ValueError("the window needs at least one word")
    spark = docs.sparkSession
    items = (
        benchmark.select("item_id", F.col("text").cast("string"))
        .filter(F.col("text") != "")
        .distinct()
    )
    item_id_type = items.schema["item_id"].dataType.simpleString()
    last_column = "longest_match" if merge else "item_start"
    with files.TemporaryFolder(spark, get_scratch_root(spark)) as temp_dir:
        items_dir = f"{files.create_folder(spark, f'{temp_dir}/benchmark')}/items"
        # Every shard opens every file, so write only as many files as the benchmark size requires.
        total_bytes = benchmark.agg(
            F.zeroifnull(F.sum(F.octet_length("text")))
        ).first()[0]
        write_table(
            items.repartition(total_bytes // BENCHMARK_BLOCK_BYTES + 1), items_dir
        )
        paths = [f"{items_dir}/{name}" for name in files.list_names(spark, items_dir)]

        def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for shard in iter_chunks(batches, "text", shard_bytes):
                yield from search_shard(
                    shard, _read_benchmark_blocks(paths, block_bytes), window, merge
                )

        schema = f"doc_id long, text_hash long, start long, length long, item_id {item_id_type}, {last_column} long"
        return keep(
            map_batches(select_keyed_texts(docs), search_partition, schema).distinct(),
            "benchmark-matches",
        )


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Find all maximal exact matches of at least ``window`` words between documents and ``(item_id, text)`` items.

    Each row holds the document key, the match's ``start`` and ``length`` in words, the ``item_id`` and
    the ``item_start``. An item shorter than the window must match in full, and an item with no words
    matches nothing. Matches from duplicate documents or items are deduplicated. Documents and items
    with a null id are matched like any other.
    """
    return _search_benchmark(docs, benchmark, window, False, shard_bytes, block_bytes)


def find_leaked_passages(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Return ``benchmark_matches`` with each item's overlapping matches merged, so a repetitive text yields one row.

    Each row has the length of its ``longest_match`` instead of ``item_start``.
    """
    return _search_benchmark(
        docs, benchmark, window, True, SHARD_BYTES, BENCHMARK_BLOCK_BYTES
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10
) -> DataFrame:
    """Drop documents that match the benchmark. An empty benchmark keeps all rows."""
    return anti_join_documents(docs, find_leaked_passages(docs, benchmark, window))
