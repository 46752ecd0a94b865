"""Hash-partitioned tables from integer keys to integer values, for statistics with about one entry per token.

Shuffling one Spark row per n-gram would cost several times the size of the text. Instead, each task
pre-aggregates duplicate keys within its block and emits a single packed row per shard.
Keys and values are matrices with one column per entry.

A hot key still arrives from every block. Each shard therefore processes its rows in bounded batches, writes
before read-only lookups, and never holds more than its own entries and one batch in memory.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from enum import IntEnum
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_batches, map_groups, stable_argsort
from erario.llm.staging import Stage
from erario.llm.varints import pack, unpack

# ``tally`` is a histogram of entry counts. Its last bucket also includes all higher counts.
SHARD_SCHEMA = "shard long, entries binary, tally array<long>"
TALLY_SIZE = 8

HELPING_BYTES = 16 << 20
# Read-write rows are buffered until all writes have arrived, so limit how many blocks may emit them.
MOST_WAITING_BLOCKS = 1 << 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Keys in the same shard have similar primary hashes, so a secondary hash distinguishes them within the shard.
_SECONDARY_HASH_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)


class AccessMode(IntEnum):
    """How a source accesses a table: write, read-write or read-only. Rows are processed in this order."""

    ADDS = 0
    ADDS_AND_ASKS = 1
    ASKS = 2


@dataclass(frozen=True)
class BlockSource:
    """A DataFrame with one block per row, and a function returning a block's keys stacked above any values to write.

    Sources that perform lookups must have a unique numeric ID in the ``block`` column.
    """

    blocks: DataFrame
    entries_of: Callable[[pa.RecordBatch], np.ndarray]
    role: AccessMode


def _unpack_entries(packed: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    values, counts = unpack(packed)
    return values.reshape(-1, width).T, counts // width


def _iter_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(row, 1) for batch in batches for row in range(len(batch)))


def map_blocks(
    blocks: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each row of a DataFrame that has one block per row."""
    return map_batches(
        blocks, lambda batches: map(func, _iter_single_row_batches(batches)), schema
    )


def _hash_keys(
    keys: np.ndarray, multiplier: np.uint64 = _HASH_MULTIPLIER
) -> np.ndarray:
    """Return a 40-bit hash of each key."""
    hashes = keys[0].view(np.uint64) * multiplier
    for component in keys[1:]:
        hashes ^= hashes >> 29
        hashes ^= component.view(np.uint64)
        hashes *= multiplier
    return (hashes >> 24).view(np.int64)


def distinct_keys(keys: np.ndarray, ranks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, ordered by rank and then key, and the inverse indices."""
    order = stable_argsort(ranks)
    ranks = ranks[order]
    ties = np.flatnonzero(ranks[1:] == ranks[:-1])

    def detect_collisions() -> np.ndarray:
        return (
            keys.take(order[ties], axis=1) != keys.take(order[ties + 1], axis=1)
        ).any(axis=0)

    if (is_collision := detect_collisions()).any():
        colliding = np.flatnonzero(np.isin(ranks, ranks[ties[is_collision]]))
        order[colliding] = order[colliding][
            np.lexsort([*keys[:, order[colliding]], ranks[colliding]])
        ]
        is_collision = detect_collisions()
    is_first = np.ones(len(order), bool)
    inverse = np.empty_like(order)
    is_first[ties + 1] = is_collision
    inverse[order] = np.cumsum(is_first) - 1
    return order.compress(is_first), inverse


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (n_bytes := n_bytes + batch.nbytes) >= HELPING_BYTES and batch["role"][
            -1
        ].as_py() != AccessMode.ADDS_AND_ASKS:
            yield pa.concat_batches(buffer)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


@dataclass(frozen=True)
class TableLayout:
    """A table's shard count, key width in integers, and merge function per value. The first value is a count.

    Lookups return the first ``answer_width`` rows of the values, or of ``reply(shard_id, values)`` if it is set.
    """

    n_shards: int
    key_width: int
    merges: Sequence[np.ufunc]
    answer_width: int
    reply: Callable[[int, np.ndarray], np.ndarray] | None = None

    def entries(self, shard: pa.RecordBatch) -> np.ndarray:
        """Unpack one table row into a matrix of keys stacked above values."""
        return _unpack_entries(shard["entries"], self.key_width + len(self.merges))[0]

    def _shards(self, ranks: np.ndarray) -> np.ndarray:
        return (ranks >> 9) * self.n_shards >> 31

    def _merged(
        self, keys: np.ndarray, values: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return entries aggregated by key and the ``distinct_keys`` result. Keys past the last value add nothing."""
        first_indices, inverse = distinct_keys(keys, ranks)
        entries = np.zeros((len(keys) + len(values), len(first_indices)), np.int64)
        keys.take(first_indices, axis=1, out=entries[: len(keys)], mode="clip")
        for merge, acc, updates in zip(self.merges, entries[len(keys) :], values):
            merge.at(acc, inverse[: len(updates)], updates)
        return entries, first_indices, inverse

    def _sent(self, source: BlockSource, part: int, n_parts: int) -> DataFrame:
        """Return the source's packed request rows for one of ``n_parts`` shard ranges."""
        get_entries = source.entries_of
        mode = source.role
        key_width = self.key_width
        start_shard, stop_shard = (
            self.n_shards * bound // n_parts for bound in (part, part + 1)
        )

        def partition_block(block: pa.RecordBatch) -> Columns:
            entries = get_entries(block)[
                : key_width if mode == AccessMode.ASKS else None
            ]
            hashes = _hash_keys(entries[:key_width])
            if n_parts > 1:
                shards = self._shards(hashes)
                in_range = np.flatnonzero(
                    (start_shard <= shards) & (shards < stop_shard)
                )
                entries = entries.take(in_range, axis=1)
                hashes = hashes[in_range]
            entries, first_indices, _ = self._merged(
                entries[:key_width], entries[key_width:], hashes
            )
            shards = self._shards(hashes[first_indices])
            starts = np.flatnonzero(np.diff(shards, prepend=-1) > 0)
            block_column = (
                {}
                if mode == AccessMode.ADDS
                else {"block": np.full(len(starts), block["block"][0].as_py())}
            )
            packed = pack(entries.T, np.diff(starts, append=len(shards)))
            return {
                "shard": shards[starts],
                "role": np.full(len(starts), mode),
                "entries": packed,
                **block_column,
            }

        return map_blocks(
            source.blocks,
            partition_block,
            "shard long, role long, block long, entries binary",
        )

    def _served(self, rows: DataFrame, write: bool) -> DataFrame:
        """Return the lookup results and, if ``write`` is set, the table rows, which have a null ``block``."""
        key_width = self.key_width
        entry_width = self.key_width + len(self.merges)

        def process_shard(
            shard_key: tuple[int], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[Columns]:
            state = np.empty((entry_width, 0), np.int64)
            for batch in _coalesce_batches(batches):
                first_reader, n_writers = np.searchsorted(
                    batch["role"], [AccessMode.ADDS_AND_ASKS, AccessMode.ASKS]
                )
                updates, update_sizes = _unpack_entries(
                    batch["entries"][:n_writers], entry_width
                )
                lookup_keys, lookup_sizes = _unpack_entries(
                    batch["entries"][n_writers:], key_width
                )
                keys = np.empty(
                    (
                        key_width,
                        state.shape[1] + updates.shape[1] + lookup_keys.shape[1],
                    ),
                    np.int64,
                )
                np.concatenate(
                    [state[:key_width], updates[:key_width], lookup_keys],
                    axis=1,
                    out=keys,
                )
                state, _, inverse = self._merged(
                    keys,
                    np.hstack([state[key_width:], updates[key_width:]]),
                    _hash_keys(keys, _SECONDARY_HASH_MULTIPLIER),
                )
                if len(sizes := np.append(update_sizes, lookup_sizes)[first_reader:]):
                    results = (
                        self.reply(*shard_key, state[key_width:])
                        if self.reply
                        else state[key_width:]
                    )[: self.answer_width]
                    packed_results = pack(
                        results.take(inverse[-sizes.sum() :], axis=1).T, sizes
                    )
                    yield {
                        "shard": shard_key * len(sizes),
                        "block": batch["block"][first_reader:],
                        "entries": packed_results,
                    }
                state = state.compress(state[key_width] > 0, axis=1)
            if write:
                histogram = np.bincount(
                    state[key_width].clip(max=TALLY_SIZE - 1), minlength=TALLY_SIZE
                )
                yield {
                    "shard": shard_key,
                    "entries": pack(state.T),
                    "tally": [histogram],
                }

        return map_groups(
            rows,
            ["shard"],
            process_shard,
            f"block long, {SHARD_SCHEMA}",
            order=["role"],
        )

    def build(
        self, source: BlockSource, stage: Stage, n_parts: int = 1
    ) -> tuple[DataFrame, DataFrame]:
        """Build a table from ``source`` and return it with the results of any lookups against the completed table.

        Shards are built in ``n_parts`` passes, each of which needs ``1 / n_parts`` of the shuffle disk space.
        """
        sources = [source]
        if (
            source.role == AccessMode.ADDS_AND_ASKS
            and source.blocks.count() > MOST_WAITING_BLOCKS
        ):
            sources = [
                BlockSource(source.blocks, source.entries_of, mode)
                for mode in (AccessMode.ADDS, AccessMode.ASKS)
            ]
        requests_by_part = (
            [self._sent(src, part, n_parts) for src in sources]
            for part in range(n_parts)
        )
        staged_dfs = (
            stage(self._served(reduce(DataFrame.union, request_dfs), write=True))
            for request_dfs in requests_by_part
        )
        output_df = reduce(DataFrame.union, staged_dfs)
        return output_df.filter(F.isnull("block")).drop("block"), output_df.filter(
            F.isnotnull("block")
        )

    def look_up(
        self,
        table: DataFrame,
        blocks: DataFrame,
        get_keys: Callable[[pa.RecordBatch], np.ndarray],
    ) -> DataFrame:
        """Look up each block's keys in ``table``. Blocks must have a unique ``block`` ID."""
        entries_df = table.select(
            "shard", "entries", F.lit(AccessMode.ADDS.value).alias("role")
        )
        requests_df = self._sent(BlockSource(blocks, get_keys, AccessMode.ASKS), 0, 1)
        return self._served(
            requests_df.unionByName(entries_df, allowMissingColumns=True), write=False
        )

    def values_for(self, keys: np.ndarray, packed_results: pa.Array) -> np.ndarray:
        """Unpack a block's lookup results, aligned with the ``keys`` it requested. Missing keys get zeros."""
        values, _ = _unpack_entries(packed_results.flatten(), self.answer_width)
        return values.take(distinct_keys(keys, _hash_keys(keys))[1], axis=1)


def attach_lookup_results(
    blocks: DataFrame, results_df: DataFrame, name: str
) -> DataFrame:
    """Left-join each block's lookup results as column ``name``, to be unpacked with ``values_for``."""
    sorted_entries = F.sort_array(F.collect_list(F.struct("shard", "entries")))[
        "entries"
    ]
    block_results_df = (
        results_df.repartition("block").groupBy("block").agg(sorted_entries.alias(name))
    )
    return blocks.join(block_results_df.hint("merge"), "block", "left")
