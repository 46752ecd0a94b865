"""Word tokenisation, as Spark expressions and on Arrow arrays inside a task."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of ASCII letters, ASCII digits and non-ASCII characters.
ALPHANUMERIC_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

_UPPER = string.ascii_uppercase.encode()
_LOWER = string.ascii_lowercase.encode()
_NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Byte translation tables, one per pattern above, that turn text into lowercase, whitespace-separated words.
LOWERCASE_TRANSLATION = bytes.maketrans(_UPPER, _LOWER)
LOWERCASE_ALPHANUMERIC_TRANSLATION = bytes.maketrans(
    _UPPER + _NOT_ALPHANUMERIC, _LOWER + b" " * len(_NOT_ALPHANUMERIC)
)


def extract_words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Tokenise ``text`` into an array of words."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def get_utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and each text's start offset followed by the final end offset."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def split_words(texts: pa.Array, translation: bytes) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of the words in all texts, and the word count of each text."""
    validity, offsets, data = texts.buffers()
    translated = pa.py_buffer(data.to_pybytes().translate(translation))
    normalised = pa.Array.from_buffers(
        texts.type, len(texts), [validity, offsets, translated], offset=texts.offset
    )
    tokens = pc.ascii_split_whitespace(normalised)
    is_non_empty = pc.not_equal(pc.binary_length(tokens.flatten()), 0)
    text_indices = pc.list_parent_indices(tokens).filter(is_non_empty).to_numpy()
    return tokens.flatten().filter(is_non_empty), np.bincount(
        text_indices, minlength=len(texts)
    )
