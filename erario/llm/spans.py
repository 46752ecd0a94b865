"""Spark expressions for arrays of half-open ``(start, stop)`` spans."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from erario.functions.arrays import let


def merge_spans(spans: Column) -> Column:
    """Merge overlapping and adjacent spans and return them in sorted order."""

    def merge_endpoints(endpoints: Column) -> Column:
        # With starts and stops sorted independently, there is a gap wherever a start exceeds the previous stop.
        starts = endpoints["starts"]
        stops = endpoints["stops"]
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(stops, i - 1))
        )
        merged_stops = F.filter(
            stops,
            lambda stop, i: (i == F.size(stops) - 1) | (stop < F.get(starts, i + 1)),
        )
        return F.zip_with(
            merged_starts,
            merged_stops,
            lambda start, stop: F.struct(start.alias("start"), stop.alias("stop")),
        )

    endpoints = F.struct(
        F.sort_array(spans["start"]).alias("starts"),
        F.sort_array(spans["stop"]).alias("stops"),
    )
    return let(endpoints, merge_endpoints)


def total_length(spans: Column | str) -> Column:
    """Return the sum of the span lengths, or zero if ``spans`` is null."""
    return F.zeroifnull(
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        )
    )
