"""Candidate pair generation by self-joining lines on their fingerprint blocks.

By the pigeonhole principle, edits that change fewer blocks than a fingerprint has leave one intact, so similar
lines share that block's bucket. Each line belongs to about twenty buckets and is nearly always their only member,
so one Spark row per membership would make this join the largest shuffle of a job. Each task therefore packs its
members for one shard of buckets into a single row.

Hot buckets are never collected or expanded into pairs here. Each task sends the shard just enough members to
detect that a bucket is hot, and all the bucket's members are emitted as individual rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from erario.llm.batches import (
    Columns,
    iter_chunks,
    map_batches,
    map_groups,
    stable_argsort,
)
from erario.llm.sparse_simhash import N_BLOCKS, compute_line_fingerprints

MEMBERS_PER_SHARD = 1 << 18
HOT_BUCKET_THRESHOLD = 32
SKETCH_COLUMNS = ("sketch_0", "sketch_1")

_CHUNK_BYTES = 1 << 19
_BUCKETS_PER_LINE = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# The upper 32 bits of a bucket id hold its shard, so they needn't be shuffled with each member.
_MEMBER, _SENT_MEMBER = (
    np.dtype(
        [
            ("bucket", bucket_dtype),
            ("line_id", "<i8"),
            *((name, "<i8") for name in SKETCH_COLUMNS),
        ]
    )
    for bucket_dtype in ("<i8", "<u4")
)
_CANDIDATE_SCHEMA = "line_id long, other_line_id long, nearest boolean, bucket long, sketch_0 long, sketch_1 long"


def _build_bucket_members(
    chunk: pa.RecordBatch, min_length_ratio: float, n_shards: int
) -> Iterator[np.ndarray]:
    for fingerprints in compute_line_fingerprints(chunk["line"], min_length_ratio):
        row_indices, block_indices = np.nonzero(fingerprints.quorum)
        hashes = (
            (fingerprints.scale * N_BLOCKS + block_indices) << 32
            | fingerprints.blocks[fingerprints.quorum]
        ).view(np.uint64) * _HASH_MULTIPLIER
        hashes = (hashes ^ hashes >> 29) * _HASH_MULTIPLIER
        lines = np.empty(len(fingerprints.rows), _MEMBER)
        lines["line_id"] = chunk["line_id"].to_numpy()[fingerprints.rows]
        lines[SKETCH_COLUMNS[0]], lines[SKETCH_COLUMNS[1]] = fingerprints.sketches().T
        members = lines.take(row_indices)
        members["bucket"] = (
            (hashes >> 32) * np.uint64(n_shards)
        ) >> 32 << 32 | hashes & 0xFFFFFFFF
        yield members


def _coalesce_parts(parts: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate consecutive arrays into batches of at least ``MEMBERS_PER_SHARD`` rows. The last may be smaller."""
    buffer, size = [], 0
    for part in parts:
        buffer.append(part)
        if (size := size + len(part)) >= MEMBERS_PER_SHARD:
            yield np.concatenate(buffer)
            buffer, size = [], 0
    if size:
        yield np.concatenate(buffer)


def _sort_by_bucket(members: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the members sorted by bucket, each member's position within its bucket, and that bucket's size."""
    members = members.take(stable_argsort(members["bucket"]))
    starts = np.flatnonzero(
        np.append(True, members["bucket"][1:] != members["bucket"][:-1])
    )
    sizes = np.diff(starts, append=len(members))
    return (
        members,
        np.arange(len(members)) - np.repeat(starts, sizes),
        np.repeat(sizes, sizes),
    )


def _partition_members(
    batches: Iterator[pa.RecordBatch],
    min_length_ratio: float,
    n_shards: int,
    crowd: int,
) -> Iterator[Columns]:
    chunks = iter_chunks(batches, "line", _CHUNK_BYTES)
    parts = (
        members
        for chunk in chunks
        for members in _build_bucket_members(chunk, min_length_ratio, n_shards)
    )
    for batch_no, member_batch in enumerate(_coalesce_parts(parts), start=1):
        members, positions, _ = _sort_by_bucket(member_batch)
        for salt, mask in (
            (0, positions < crowd),
            (TaskContext.get().partitionId() << 32 | batch_no, positions >= crowd),
        ):
            if len(selected := members.compress(mask)):
                shard_starts = np.flatnonzero(
                    np.diff(selected["bucket"] >> 32, prepend=-1)
                )
                packed = [
                    part.tobytes()
                    for part in np.split(
                        selected.astype(_SENT_MEMBER), shard_starts[1:]
                    )
                ]
                yield {
                    "shard": selected["bucket"][shard_starts] >> 32,
                    "surplus": [salt] * len(packed),
                    "members": packed,
                }


def build_bucket_shards(
    lines: DataFrame,
    min_length_ratio: float,
    n_shards: int,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return the packed bucket ``members`` for each ``shard``.

    Members beyond a task's first ``crowd`` in a bucket go into separate rows, salted with a non-zero ``surplus``.
    """
    partition_fn = partial(
        _partition_members,
        min_length_ratio=min_length_ratio,
        n_shards=n_shards,
        crowd=crowd,
    )
    return map_batches(
        lines.select("line_id", "line"),
        partition_fn,
        "shard long, surplus long, members binary",
    )


def _find_close_pairs(
    members: np.ndarray, places: np.ndarray, max_bits: int
) -> Iterator[Columns]:
    indices, has_match, offset = (
        np.arange(len(members)),
        np.zeros(len(members), bool),
        1,
    )
    while len(indices := indices[places[indices] >= offset]):
        differing_bits = (
            (members[name][indices] ^ members[name][indices - offset]).view(np.uint64)
            for name in SKETCH_COLUMNS
        )
        match_indices = indices[sum(map(np.bitwise_count, differing_bits)) <= max_bits]
        pair_ids = (
            members["line_id"][match_indices],
            members["line_id"][match_indices - offset],
        )
        yield {
            "line_id": np.minimum(*pair_ids),
            "other_line_id": np.maximum(*pair_ids),
            "nearest": ~has_match[match_indices],
        }
        has_match[match_indices], offset = True, offset + 1


def _search_bucket_shard(
    key: tuple[int, int], batches: Iterator[pa.RecordBatch], max_bits: int, crowd: int
) -> Iterator[Columns]:
    shard, is_surplus = key

    def build_hot_bucket_rows(hot_members: np.ndarray) -> Columns:
        return {name: hot_members[name] for name in _MEMBER.names} | {
            "bucket": hot_members["bucket"].astype(np.int64) | shard << 32
        }

    buffered = np.empty(0, _SENT_MEMBER)
    for incoming in _coalesce_parts(
        np.frombuffer(part.as_buffer(), _SENT_MEMBER)
        for batch in batches
        for part in batch["members"]
    ):
        members, positions, sizes = _sort_by_bucket(
            np.concatenate([buffered, incoming])
        )
        within_limit = positions < (0 if is_surplus else crowd)
        yield build_hot_bucket_rows(members.compress(~within_limit))
        buffered = members.compress(within_limit)
        positions = positions[within_limit]
        sizes = sizes[within_limit]
    yield build_hot_bucket_rows(buffered.compress(sizes >= crowd))
    in_small_bucket = (1 < sizes) & (sizes < crowd)
    yield from _find_close_pairs(
        buffered.compress(in_small_bucket), positions[in_small_bucket], max_bits
    )


def meetings(
    lines: DataFrame,
    min_length_ratio: float,
    max_bits: int,
    per_shard: int = MEMBERS_PER_SHARD,
    crowd: int = HOT_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return candidate pairs and hot bucket members, given rows with a unique ``line_id`` and a ``line``.

    Two lines in a bucket with fewer than ``crowd`` members, whose sketches differ in at most ``max_bits`` bits, produce
    a row with the lower ``line_id`` and the ``other_line_id``. At most one pair per line and bucket is flagged
    ``nearest``. Each member of a larger (hot) bucket produces a row with its ``line_id``, ``bucket`` and sketch.
    """
    shards = build_bucket_shards(
        lines,
        min_length_ratio,
        lines.count() * _BUCKETS_PER_LINE // per_shard + 1,
        crowd,
    )
    return map_groups(
        shards,
        ["shard", "surplus"],
        partial(_search_bucket_shard, max_bits=max_bits, crowd=crowd),
        _CANDIDATE_SCHEMA,
    )
