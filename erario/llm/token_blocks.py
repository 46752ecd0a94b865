"""Tokenise a corpus into blocks of integer token ids, using a vocabulary that maps words to ids.

Words are split on ASCII whitespace, lower-cased (A to Z only) and identified by 64-bit hashes.
Frequent words get small ids, which reduces the size of all downstream shuffles and tables.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_chunks, sizes_to_offsets, stable_argsort
from erario.llm.documents import select_keyed_texts
from erario.llm.sharded_tables import (
    TableLayout,
    distinct_keys,
    map_blocks,
    attach_lookup_results,
)
from erario.llm.simhash import hash_features
from erario.llm.varints import pack, unpack
from erario.llm.words import LOWERCASE_TRANSLATION, get_utf8_buffer

BLOCK_BYTES = 4 << 20

# Special token ids, followed by the first id available to vocabulary words.
UNKNOWN, START, END, _FIRST_WORD = range(4)

_SHORT_WORD_BYTES = 24
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of the word hashes of all texts, and the word count of each text."""
    data, text_offsets = get_utf8_buffer(texts)
    lowercased = (
        np.insert(data, text_offsets, ord(" "))
        .tobytes()
        .translate(LOWERCASE_TRANSLATION)
        + b" " * 8
    )
    data = np.frombuffer(lowercased, np.uint8)
    boundaries = (
        np.flatnonzero(np.diff((data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)))
        + 1
    )
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    # Hashing is vectorised across words, eight bytes per pass. Long words are rare and are hashed individually.
    chunks = np.ndarray(len(data) - 7, "<u8", data, strides=1)
    hashes = lengths.view(np.uint64) * _HASH_MULTIPLIER
    for offset in range(0, _SHORT_WORD_BYTES, 8):
        indices = np.flatnonzero(lengths > offset)
        mixed = (
            hashes[indices]
            ^ chunks[starts[indices] + offset]
            & _LOW_BYTE_MASKS.take(lengths[indices] - offset, mode="clip")
        ) * _HASH_MULTIPLIER
        mixed = (mixed ^ mixed >> 32) * _HASH_MULTIPLIER
        hashes[indices] = mixed ^ mixed >> 29
    indices = np.flatnonzero(lengths > _SHORT_WORD_BYTES)
    hashes[indices] = hash_features(
        lowercased[start:stop]
        for start, stop in boundaries.reshape(-1, 2)[indices].tolist()
    )
    return hashes, np.diff(
        np.searchsorted(starts, text_offsets + np.arange(len(text_offsets)))
    )


def _encode_word_block(piece: pa.RecordBatch) -> Columns:
    (word_hashes, sizes), is_training = (
        hash_words(piece["text"]),
        piece["taught"].to_numpy(),
    )
    first_indices, codes = distinct_keys(
        word_hashes[None], (word_hashes >> 24).view(np.int64)
    )
    return {
        "doc_ids": [piece["doc_id"].to_pylist()],
        "sizes": pack(sizes),
        "taught": pack(is_training),
        "n_tokens": [len(word_hashes) + len(sizes)],
        "n_taught": [np.dot(sizes + 1, is_training)],
        "codes": pack(codes),
        "hashes": [word_hashes[first_indices].astype("<u8").tobytes()],
    }


def build_word_blocks(docs: DataFrame, taught: Column) -> DataFrame:
    """Group whole documents into numbered blocks, dictionary-encoded as distinct word ``hashes`` and ``codes``.

    ``taught`` flags the documents used to train a model; null is treated as false.
    """
    texts = select_keyed_texts(
        docs, F.when(taught, 1).otherwise(0).alias("taught")
    ).drop("text_hash")
    schema = "doc_ids array<long>, sizes binary, taught binary, n_tokens long, n_taught long, codes binary, hashes binary"
    return map_chunks(texts, _encode_word_block, schema, size=BLOCK_BYTES).withColumn(
        "block", F.monotonically_increasing_id()
    )


def count_tokens(blocks: DataFrame) -> tuple[int, int]:
    """Return the token counts of all documents and of the training documents, including ``END`` tokens."""
    return tuple(
        blocks.agg(
            F.zeroifnull(F.sum("n_tokens")), F.zeroifnull(F.sum("n_taught"))
        ).first()
    )


def _assign_token_ids(shard: int, counts: np.ndarray, n_shards: int) -> np.ndarray:
    """Assign unique ids in approximate frequency order. Interleaving per-shard ranks avoids a global sort."""
    ranks = np.argsort(np.argsort(-counts, kind="stable"))
    return np.vstack(
        [np.where(counts > 0, _FIRST_WORD + ranks * n_shards + shard, UNKNOWN), counts]
    )


def build_vocabulary_layout(n_shards: int) -> TableLayout:
    """Build the table layout that maps a three-part word hash to its count. Lookups return (token id, count)."""
    return TableLayout(
        n_shards,
        3,
        [np.add],
        answer_width=2,
        reply=partial(_assign_token_ids, n_shards=n_shards),
    )


def word_keys(block: pa.RecordBatch) -> np.ndarray:
    """Return the vocabulary lookup keys for a word block."""
    hashes = np.frombuffer(block["hashes"][0].as_py(), "<i8")
    return np.stack([hashes & 0xFFFFFFF, hashes >> 28 & 0xFFFFFFF, hashes >> 56 & 0xFF])


def word_counts(block: pa.RecordBatch) -> np.ndarray:
    """Return the vocabulary entries for a word block: each word's key and its count in the training documents."""
    keys = word_keys(block)
    is_training = np.repeat(unpack(block["taught"])[0] > 0, unpack(block["sizes"])[0])
    return np.vstack(
        [
            keys,
            np.bincount(
                unpack(block["codes"])[0][is_training], minlength=keys.shape[1]
            ),
        ]
    )


def build_token_blocks(
    blocks: DataFrame, lookup_results: DataFrame, layout: TableLayout
) -> DataFrame:
    """Convert word blocks to token blocks, with token ids (``words``) and ``counts`` from the vocabulary lookup."""

    def encode_tokens(block: pa.RecordBatch) -> Columns:
        token_ids, counts = layout.values_for(word_keys(block), block["answer"])
        passthrough_columns = {
            name: block[name] for name in ("block", "doc_ids", "sizes", "taught")
        }
        counts_by_id = counts[np.unique(token_ids, return_index=True)[1]]
        return {
            **passthrough_columns,
            "words": pack(token_ids[unpack(block["codes"])[0]]),
            "counts": pack(counts_by_id),
        }

    schema = "block long, doc_ids array<long>, sizes binary, taught binary, words binary, counts binary"
    return map_blocks(
        attach_lookup_results(blocks, lookup_results, "answer"), encode_tokens, schema
    )


class TokenBlock:
    """A decoded token block, in which each document's words are followed by an ``END`` token."""

    def __init__(self, block: pa.RecordBatch):
        self.block = block
        self.words = unpack(block["words"])[0]
        self.lengths = unpack(block["sizes"])[0] + 1
        self.starts = sizes_to_offsets(self.lengths)[:-1]

    def _with_ends(self, word_values: np.ndarray, end_value: int) -> np.ndarray:
        return np.insert(word_values, np.cumsum(self.lengths - 1), end_value)

    def taught(self) -> np.ndarray:
        """Return a per-token mask: 1 for tokens in training documents, 0 otherwise."""
        return np.repeat(unpack(self.block["taught"])[0], self.lengths)

    def unigram_counts(self, n_ends: int) -> np.ndarray:
        """Return how often each token occurs in the training data."""
        sort_order = stable_argsort(self.words)
        counts = np.empty_like(self.words)
        group_starts = np.flatnonzero(np.diff(self.words[sort_order], prepend=-1) > 0)
        counts[sort_order] = np.repeat(
            unpack(self.block["counts"])[0],
            np.diff(group_starts, append=len(sort_order)),
        )
        return self._with_ends(counts, n_ends)

    def ngrams(self, order: int) -> np.ndarray:
        """Return the n-gram ending at each token, left-padded with ``START`` at the beginning of a document."""
        grams = np.empty((order, self.lengths.sum()), np.int64)
        grams[-1] = self._with_ends(self.words, END)
        for row in reversed(range(order - 1)):
            grams[row, 1:] = grams[row + 1, :-1]
            grams[row, self.starts] = START
        return grams
