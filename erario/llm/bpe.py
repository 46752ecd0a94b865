"""Byte-level BPE using a table of distinct words, so that each word is tokenized only once.

Spark splits the texts into words and counts them, and each distinct word is encoded. The token ids are
then joined back to the word positions in two ways. The most frequent words, which are bounded in number
and include every hot key, use a map-side join. The long tail uses a shuffle join. In the meantime, each
text is persisted to the shared folder as a list of indices into the frequent-word table, under a unique
row id. This avoids splitting it again and keeps duplicate documents from skewing a single task.

Decoding is a map-side join of the token ids with the broadcast vocabulary.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.llm.batches import (
    Columns,
    limit_arrow_batch_size,
    bounded_slices,
    map_batches,
    map_chunks,
    sizes_to_offsets,
)
from erario.llm.documents import select_keyed_texts
from erario.llm.staging import Stage, keep, workspace
from erario.llm.varints import pack, unpack
from erario.llm.words import extract_words

MAX_FREQUENT_WORDS = 1 << 19

# A word includes its leading whitespace, and letters are split from trailing punctuation. The byte-level
# pre-tokenizer also splits at these boundaries, under any Unicode version, and applies the finer splits itself.
# The pattern never backtracks over a run or rescans it, because the rest of the pattern always matches.
_WORD_PATTERN = r"(?!\z)\p{IsWhite_Space}*(?:\p{L}+(?:(?=[.,;:!?])|\P{IsWhite_Space}*)|\P{IsWhite_Space}*)"

# Longer words are never broadcast, which bounds the frequent-word table in bytes as well as in rows.
_MAX_FREQUENT_BYTES = 32
_RARE_WORD_INDEX = 0
_LOOKUP_BYTES = 8 << 20
_WORDS_PER_CHUNK = 1 << 19
_COLUMN_TYPES = {
    "n_tokens": "long",
    "ids": "array<int>",
    "packed_ids": "binary",
    "decoded": "string",
}


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Return the tokenizer JSON with truncation and padding disabled. It must support word-by-word encoding."""
    definition = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    if (
        not uses_byte_level_regex
        or pre_tokenizer["add_prefix_space"]
        or definition["normalizer"]
        or model.get("dropout")
    ):
        raise ValueError(
            "only byte-level tokenizers without a normalizer, prefix space or dropout are supported"
        )
    for token in definition["added_tokens"]:
        if (
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,;:!?]", token["content"])
        ):
            raise ValueError(
                f"the added token {token['content']!r} can reach across words"
            )
    return json.dumps({**definition, "truncation": None, "padding": None})


def _decode_varint_ids(varints: pa.Array) -> pa.Array:
    ids, sizes = unpack(varints)
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids.astype(np.int32))


def _encode_words(
    batches: Iterator[pa.RecordBatch], definition: Broadcast
) -> Iterator[Columns]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or tokenizers.Tokenizer.from_str(definition.value)
        id_lists = [
            tokenizer.encode(word, add_special_tokens=False).ids
            for word in batch["word"].to_pylist()
        ]
        ids = pa.array(id_lists, pa.list_(pa.int32()))
        varints = pack(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())
        yield {
            "word": batch["word"],
            "count": batch["count"],
            "ids": ids,
            "varints": varints,
        }


def build_word_table(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each distinct ``word`` with its ``count``, its token ``ids`` and the same ids packed as ``varints``."""
    definition = docs.sparkSession.sparkContext.broadcast(
        read_tokenizer_definition(tokenizer_path)
    )
    word_counts = (
        select_keyed_texts(docs)
        .select(F.explode(extract_words("text", _WORD_PATTERN)).alias("word"))
        .groupBy("word")
        .count()
    )
    schema = "word string, count long, ids array<int>, varints binary"
    return map_batches(
        word_counts, partial(_encode_words, definition=definition), schema
    )


def _collect_frequent_words(word_table: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short words with their token ids.

    The count histogram is safe to collect: a corpus of N words has fewer than sqrt(2 N) distinct counts.
    """
    short_words = word_table.filter(F.octet_length("word") <= _MAX_FREQUENT_BYTES)
    cutoff_count, total_words = 0, 0
    for count, n_words in sorted(
        short_words.groupBy("count").agg(F.count("*")).collect(), reverse=True
    ):
        if (total_words := total_words + n_words) > limit:
            cutoff_count = count
            break
    top_words = (
        short_words.filter(F.col("count") > cutoff_count)
        .toArrow()
        .sort_by([("count", "descending"), ("word", "ascending")])
    )
    return pa.table(
        {
            "word": top_words["word"],
            "ids": _decode_varint_ids(top_words["varints"].combine_chunks()),
        }
    )


def _lookup_word_indices(piece: pa.RecordBatch, frequent: Broadcast) -> Columns:
    """Return each text's 1-based indices into the frequent-word table (``places``) and its ``rare`` words in order."""
    words = piece["words"].flatten()
    sizes = piece["words"].value_lengths().to_numpy()
    word_indices = (
        pc.add(pc.index_in(words, frequent.value["word"]), 1)
        .fill_null(_RARE_WORD_INDEX)
        .to_numpy()
    )
    rare_positions = np.flatnonzero(word_indices == _RARE_WORD_INDEX)
    return {
        "doc_id": piece["doc_id"],
        "places": pack(word_indices, sizes),
        "rare": pa.ListArray.from_arrays(
            np.searchsorted(rare_positions, sizes_to_offsets(sizes)),
            words.take(rare_positions),
        ),
    }


def _index_words(docs: DataFrame, frequent: Broadcast) -> DataFrame:
    """Return each row's ``doc_id``, ``places`` and ``rare`` words, persisted so that its ``row`` id is stable."""
    words = extract_words("text", _WORD_PATTERN).alias("words")
    size = F.octet_length("text").alias("size")
    split_docs = select_keyed_texts(docs).select("doc_id", words, size)
    schema = "doc_id long, places binary, rare array<string>"
    indexed_docs = map_chunks(
        split_docs,
        partial(_lookup_word_indices, frequent=frequent),
        schema,
        by="size",
        size=_LOOKUP_BYTES,
    )
    return keep(
        indexed_docs.withColumn("row", F.monotonically_increasing_id()), "word-places"
    )


def _join_rare_word_ids(
    indexed_docs: DataFrame, word_table: DataFrame, stage: Stage
) -> DataFrame:
    """Return the packed ids of each ``row``'s rare words, in order. Staging the join frees its shuffle files."""
    rare_words = indexed_docs.select(
        "row", F.posexplode("rare").alias("position", "word")
    )
    joined = stage(
        rare_words.join(word_table.hint("merge"), "word").select(
            "row", "position", "varints"
        )
    )
    ordered_varints = F.sort_array(F.collect_list(F.struct("position", "varints")))[
        "varints"
    ]
    # A text's words are scattered across tasks, so partial aggregation before the shuffle would not help.
    return (
        joined.repartition("row").groupBy("row").agg(ordered_varints.alias("rare_ids"))
    )


def _assemble_token_ids(
    piece: pa.RecordBatch, frequent: Broadcast, pieces: Broadcast | None
) -> Columns:
    """Merge the token ids of frequent and rare words by position."""
    word_indices, sizes = unpack(piece["places"])
    frequent_ids = frequent.value["ids"]
    rare_ids = _decode_varint_ids(piece["rare_ids"].flatten())
    word_indices[word_indices == _RARE_WORD_INDEX] = (
        len(frequent_ids) + 1 + np.arange(len(rare_ids))
    )
    ids_by_word = pa.concat_arrays([*frequent_ids.chunks, rare_ids]).take(
        word_indices - 1
    )
    ids = pa.ListArray.from_arrays(
        ids_by_word.offsets.take(sizes_to_offsets(sizes)), ids_by_word.values
    )
    flat_ids = ids_by_word.values.to_numpy().astype("<u4")
    return {
        "doc_id": piece["doc_id"],
        "n_tokens": ids.value_lengths(),
        "ids": ids,
        "packed_ids": (
            flat_ids[start:stop].tobytes()
            for start, stop in pairwise(ids.offsets.to_pylist())
        ),
        "decoded": pieces and _decode_token_ids(ids, pieces.value),
    }


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    frequent_words: int = MAX_FREQUENT_WORDS,
    columns: Sequence[str] = ("ids",),
) -> DataFrame:
    """Return one row of token ``ids`` per row of ``docs``, even if its ``doc_id`` is null or duplicated.

    The ids match the tokenizer's output for the full text. No special tokens are added, but one that
    appears literally in a text gets its id. Null and empty texts have no ids. ``frequent_words`` limits
    the broadcast size, at no more than 170 bytes per word. It affects performance, never the result.

    ``columns`` may also include ``n_tokens``, ``packed_ids`` (little-endian unsigned 32-bit integers)
    and ``decoded`` (the ids decoded back to text, without the extra worker that ``decode`` would need).
    """
    spark = docs.sparkSession
    with workspace(spark) as stage:
        word_table = stage(build_word_table(docs, tokenizer_path).drop("ids"))
        frequent = spark.sparkContext.broadcast(
            _collect_frequent_words(word_table, frequent_words)
        )
        indexed_docs = _index_words(docs, frequent)
        rare_ids = keep(
            _join_rare_word_ids(indexed_docs, word_table, stage), "rare-words"
        )
    token_bytes = (
        spark.sparkContext.broadcast(_load_token_bytes(tokenizer_path))
        if "decoded" in columns
        else None
    )
    assemble = partial(_assemble_token_ids, frequent=frequent, pieces=token_bytes)
    schema = ", ".join(
        ["doc_id long", *(f"{name} {_COLUMN_TYPES[name]}" for name in columns)]
    )
    joined = indexed_docs.drop("rare").join(rare_ids.hint("merge"), "row", "left")
    return map_chunks(joined, assemble, schema, by="places", size=_WORDS_PER_CHUNK)


def _load_token_bytes(tokenizer_path: str) -> pa.Array:
    """Return each token's bytes, indexed by token id, followed by one empty sentinel entry."""
    vocabulary = tokenizers.Tokenizer.from_str(
        read_tokenizer_definition(tokenizer_path)
    ).get_vocab()
    # Byte-level vocabularies map visible Latin-1 bytes to themselves, and the rest to code points from U+0100 up.
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    char_to_byte = {
        chr(256 + remapped_bytes.index(byte) if byte in remapped_bytes else byte): byte
        for byte in range(256)
    }
    token_bytes = [b""] * (max(vocabulary.values()) + 2)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )
    return pa.array(token_bytes, pa.binary())


def _decode_token_ids(id_lists: pa.Array, token_bytes: pa.Array) -> pa.Array:
    sentinel_id = len(token_bytes) - 1
    sizes = id_lists.value_lengths().fill_null(0).to_numpy()
    texts = [pa.array([], pa.string())]
    for rows in bounded_slices(sizes, _WORDS_PER_CHUNK):
        token_ids = id_lists[rows].flatten().fill_null(sentinel_id).to_numpy()
        tokens = token_bytes.take(
            np.where(token_ids < 0, sentinel_id, token_ids.clip(max=sentinel_id))
        )
        token_lists = pa.ListArray.from_arrays(
            sizes_to_offsets(sizes[rows]), tokens, mask=id_lists[rows].is_null()
        )
        joined = pc.binary_join(token_lists, b"").to_pylist()
        texts.append(
            pa.array(
                [data and data.decode(errors="replace") for data in joined], pa.string()
            )
        )
    return pa.concat_arrays(texts)


def decode(spark: SparkSession, ids: Column | str, tokenizer_path: str) -> Column:
    """Decode an array of token ids to text, including special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become U+FFFD, as in the
    tokenizer itself. An empty array returns an empty string and a null array returns null.
    """
    limit_arrow_batch_size(spark)
    token_bytes = spark.sparkContext.broadcast(_load_token_bytes(tokenizer_path))

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return _decode_token_ids(id_lists, token_bytes.value)

    return F.arrow_udf(decode_batch, "string")(ids)
