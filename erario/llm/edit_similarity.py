"""Exact edit distance threshold checks that avoid computing the full dynamic programming (DP) matrix."""

from __future__ import annotations

from functools import lru_cache
from itertools import takewhile, zip_longest
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Number of words compared at a time while the texts match.
_RUN = 64
# Numbers of words to skip on each side to realign on two matching words, smallest total first.
_SKIPS = [(left, total - left) for total in range(1, 17) for left in range(total + 1)]
# Each cached match mask takes one bit per character of the text, so the cache is capped for large alphabets.
_CACHED_CHARACTERS = 256
# Up to this length, Spark's built-in levenshtein is faster than a Python UDF.
_SHORT_TEXT_LENGTH = 128


def greedy_edit_upper_bound(one: str, other: str) -> int:
    """Return an upper bound on the character edit distance, from a greedy word-by-word alignment."""
    left, right = one.split(" "), other.split(" ")
    left_pos, right_pos, edits = 0, 0, 0
    while left_pos < len(left) or right_pos < len(right):
        if n_matching := sum(
            takewhile(
                bool,
                map(
                    eq,
                    left[left_pos : left_pos + _RUN],
                    right[right_pos : right_pos + _RUN],
                ),
            )
        ):
            left_pos, right_pos = left_pos + n_matching, right_pos + n_matching
            continue
        candidates = (
            (left_pos + left_skip, right_pos + right_skip)
            for left_skip, right_skip in _SKIPS
        )
        left_end, right_end = next(
            ((i, j) for i, j in candidates if left[i : i + 2] == right[j : j + 2]),
            (len(left), len(right)),
        )
        edits += max(
            sum(map(len, words)) + len(words)
            for words in (left[left_pos:left_end], right[right_pos:right_end])
        )
        left_pos, right_pos = left_end, right_end
    return edits


def is_within_edit_distance(one: str, other: str, allowed: int) -> bool:
    """Check whether the Levenshtein distance is at most ``allowed``, using Myers' (1999) bit-parallel algorithm.

    A DP column is stored as bit vectors of its positive and negative vertical deltas, ``vp`` and ``vn``.
    ``hp`` and ``hn`` are the horizontal deltas, and ``d0`` marks the zero diagonal deltas. Each step along the
    diagonal that ends in the final distance adds zero or one, so the loop usually exits early.
    """
    shorter, longer = sorted((one, other), key=len)
    code_points = np.frombuffer(longer.encode("utf-32-le"), "<u4")
    row_mask = (1 << len(longer)) - 1

    @lru_cache(_CACHED_CHARACTERS)
    def get_match_mask(character: str) -> int:
        return int.from_bytes(
            np.packbits(code_points == ord(character), bitorder="little").tobytes(),
            "little",
        )

    vp = row_mask
    vn = 0
    distance = len(longer) - len(shorter)
    for row, character in enumerate(shorter, start=distance):
        if not distance <= allowed < distance + len(longer) - row:
            break
        matches = get_match_mask(character)
        d0 = (((matches & vp) + vp) ^ vp) | matches | vn
        distance += not d0 & (1 << row)
        hp = (vn | (row_mask ^ (d0 | vp))) << 1 | 1
        hn = (vp & d0) << 1
        vp = (hn | (row_mask ^ (d0 | hp))) & row_mask
        vn = d0 & hp & row_mask
    return distance <= allowed


def _strip_common_affixes(one: str, other: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which do not affect the edit distance."""
    for _ in range(2):
        min_length = min(len(one), len(other))
        mismatches = np.not_equal(
            *(
                np.frombuffer(text[:min_length].encode("utf-32-le"), "<u4")
                for text in (one, other)
            )
        )
        prefix_length = mismatches.argmax() if mismatches.any() else min_length
        one, other = one[prefix_length:][::-1], other[prefix_length:][::-1]
    return one, other


def _substitution_upper_bound(one: str, other: str) -> int:
    """Return an upper bound on the edit distance, from aligning the words by position."""
    word_pairs = zip_longest(one.split(" "), other.split(" "))
    return sum(
        max(len(left or ""), len(right or "")) + 1
        for left, right in word_pairs
        if left != right
    )


def are_within(one: str, other: str, allowed: int) -> bool:
    """Check whether the edit distance is at most ``allowed``, trying cheap upper bounds before the exact check."""
    if (
        _substitution_upper_bound(one, other) <= allowed
        or greedy_edit_upper_bound(one, other) <= allowed
    ):
        return True
    return is_within_edit_distance(*_strip_common_affixes(one, other), allowed)


def max_allowed_edits(longer_lengths: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return the maximum edit distance that meets ``min_similarity``, given the length of each pair's longer text."""
    return np.floor(np.round(longer_lengths * (1 - min_similarity), 6)).astype(np.int64)


def _check_edit_distances(
    ones: pa.Array, others: pa.Array, allowed: pa.Array
) -> pa.Array:
    return pa.array(
        map(are_within, ones.to_pylist(), others.to_pylist(), allowed.to_pylist()),
        pa.bool_(),
    )


def is_similar(one: Column, other: Column, min_similarity: float) -> Column:
    """Check whether ``1 - Levenshtein distance / length of the longer text`` is at least ``min_similarity``.

    Neither text may be null.
    """
    max_length = F.greatest(F.length(one), F.length(other))
    max_edits = F.floor(F.round(max_length * (1 - min_similarity), 6)).cast("int")
    lengths_compatible = F.abs(F.length(one) - F.length(other)) <= max_edits
    passes_short_check = (max_length > _SHORT_TEXT_LENGTH) | (
        F.call_function("levenshtein", one, other, max_edits) >= 0
    )
    long_texts = (
        F.when(max_length > _SHORT_TEXT_LENGTH, text).otherwise("")
        for text in (one, other)
    )
    return (
        lengths_compatible
        & passes_short_check
        & F.arrow_udf(_check_edit_distances, "boolean")(*long_texts, max_edits)
    )
