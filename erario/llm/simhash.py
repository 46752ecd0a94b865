"""64-bit SimHash fingerprints (Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002)."""

from __future__ import annotations

from collections.abc import Iterable
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.llm.batches import sizes_to_offsets

FINGERPRINT_BITS = 64

_SEED = 42
_LOW_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_BYTE_MAX = 255


def hash_features(features: Iterable[bytes]) -> np.ndarray:
    """Hash each feature with XXH64, using the same seed as Spark's ``xxhash64``."""
    return np.fromiter(map(xxhash.xxh64_intdigest, features, repeat(_SEED)), np.uint64)


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the bits set in over half of each group's hashes, given the group ``sizes``. Empty groups return zero."""
    result = np.zeros(len(sizes), np.uint64)
    if (non_empty := sizes > 0).any():
        starts = sizes_to_offsets(sizes)[:-1][non_empty]
        # Count eight bit positions at once, one per byte, in chunks small enough to avoid overflowing a byte.
        chunk_starts = np.union1d(starts, np.arange(0, len(hashes), _BYTE_MAX))
        for shift in range(8):
            chunk_counts = (
                np.add.reduceat((hashes >> shift) & _LOW_BIT_OF_EACH_BYTE, chunk_starts)
                .view(np.uint8)
                .reshape(-1, 8)
            )
            bit_counts = np.add.reduceat(
                chunk_counts, np.searchsorted(chunk_starts, starts), dtype=np.int64
            )
            result[non_empty] |= (2 * bit_counts > sizes[non_empty, None]).view(
                np.uint64
            ).ravel() << shift
    return result.view(np.int64)


def fingerprints(feature_lists: Iterable[Iterable[bytes]]) -> np.ndarray:
    """Compute the SimHash fingerprint of each feature list. At least one list is required."""
    hash_arrays = [hash_features(features) for features in feature_lists]
    return majority_bits(
        np.concatenate(hash_arrays), np.fromiter(map(len, hash_arrays), np.int64)
    )


def hamming_distance(left_col: str, right_col: str) -> Column:
    """Return the number of bits that differ between two fingerprint columns."""
    return F.bit_count(F.col(left_col).bitwiseXOR(F.col(right_col)))
