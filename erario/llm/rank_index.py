"""A learned index that maps the rank of a boundary in a text to its offset.

Offsets grow almost linearly with rank, so a piecewise linear model with a few segments predicts them within
a fixed error (Kraska et al., "The Case for Learned Index Structures", 2018). A one-byte residual per boundary
corrects the prediction, which makes every lookup exact. Interpolation uses integer arithmetic, so the tasks
that fit an index and the Spark expression that reads it always round the same way.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.arrays import let
from erario.llm.batches import expand_ranges, sizes_to_offsets

# Each segment connects two consecutive knots. ``ranks`` and ``offsets`` are the knots' coordinates.
INDEX_TYPE = "struct<ranks: array<long>, offsets: array<long>, residuals: binary>"
MAX_ERROR_LIMIT = 127


def _fit_knots(
    offsets: np.ndarray, bounds: np.ndarray, max_error: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bisect segments until all residuals are within ``max_error``, vectorized across all texts."""
    left, right = bounds[:-1], bounds[1:] - 1
    is_knot = np.zeros(len(offsets), bool)
    residuals = np.zeros(len(offsets), np.int64)
    is_knot[left] = is_knot[right] = True
    left, right = left[left < right], right[left < right]
    while len(left):
        dx = right - left
        dy = offsets[right] - offsets[left]
        steps = expand_ranges(0, dx)
        indices = np.repeat(left, dx) + steps
        errors = (
            offsets[indices]
            - np.repeat(offsets[left], dx)
            - steps * np.repeat(dy, dx) // np.repeat(dx, dx)
        )
        residuals[indices] = errors
        needs_split = (
            np.maximum.reduceat(np.abs(errors), sizes_to_offsets(dx)[:-1]) > max_error
        )
        middle = (left[needs_split] + right[needs_split]) // 2
        is_knot[middle] = True
        left = np.append(left[needs_split], middle)
        right = np.append(middle, right[needs_split])
    return np.flatnonzero(is_knot), residuals


def fit_indexes(
    offsets: np.ndarray, sizes: np.ndarray, max_error: int
) -> pa.StructArray:
    """Fit one index per group of increasing offsets. ``sizes`` gives the group lengths, which must be positive."""
    bounds = sizes_to_offsets(sizes)
    knots, residuals = _fit_knots(offsets, bounds, max_error)
    knot_bounds = np.searchsorted(knots, bounds)
    ranks = knots - np.repeat(bounds[:-1], np.diff(knot_bounds))
    residual_buffers = [
        None,
        pa.py_buffer(bounds),
        pa.py_buffer((residuals + MAX_ERROR_LIMIT).astype(np.uint8)),
    ]
    fields = {
        "ranks": pa.ListArray.from_arrays(knot_bounds, ranks),
        "offsets": pa.ListArray.from_arrays(knot_bounds, offsets[knots]),
        "residuals": pa.Array.from_buffers(
            pa.large_binary(), len(sizes), residual_buffers
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def last_rank(index: Column) -> Column:
    """Return the highest rank in the index. Ranks start at 0."""
    return F.element_at(index["ranks"], -1)


def predicted_offset(index: Column, rank: Column) -> Column:
    """Predict the offset of ``rank`` by linear interpolation within its segment."""

    def interpolate(knot: Column) -> Column:
        start_rank = index["ranks"][knot]
        dx = F.get(index["ranks"], knot + 1) - index["ranks"][knot]
        start_offset = index["offsets"][knot]
        dy = F.get(index["offsets"], knot + 1) - index["offsets"][knot]
        return start_offset + F.zeroifnull(
            F.call_function("div", (rank - start_rank) * dy, dx)
        )

    return let(
        F.size(F.filter(index["ranks"], lambda knot_rank: knot_rank <= rank)) - 1,
        interpolate,
    )


def offset_at(index: Column, rank: Column) -> Column:
    """Return the exact offset of the boundary at ``rank`` by adding its stored residual to the prediction."""
    biased_residual = F.conv(
        F.hex(F.substring(index["residuals"], (rank + 1).cast("int"), 1)), 16, 10
    ).cast("long")
    return predicted_offset(index, rank) + biased_residual - MAX_ERROR_LIMIT
