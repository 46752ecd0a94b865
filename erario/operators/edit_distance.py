"""An exact edit-distance join that avoids an all-pairs comparison.

Two strings within d edits become equal after at most d characters are deleted from each, so these
deletion variants serve as the join key. Only strings within 2d edits of each other are paired, even
when many share a long common phrase, which makes joins on prefixes or n-grams quadratic.

Most deletion variants can be pruned. An edit can always be placed where two strings first differ,
so a deletion is only tried where a string diverges from one on the other side of the join, as
determined from its neighbours in sort order. Strings are reversed first, because names tend to end
with their most distinctive word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.operators.groups import first_per_key
from erario.scratch import checkpoint

_NEIGHBOURS = 3
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def _get_opposite_side_neighbours(
    offset_fn: str, boundary_fn: str
) -> dict[str, Column]:
    """Return the other join side's nearest variants in one direction, defaulting to the partition's boundary value."""

    def build_neighbour_sql(side_filter: str, n: int) -> str:
        return f"{offset_fn}(IF({side_filter}, rest, NULL), {n}) IGNORE NULLS OVER (PARTITION BY stretch ORDER BY rest)"

    boundary = f"{boundary_fn}(rest) OVER (PARTITION BY stretch ORDER BY rest {_UNBOUNDED_FRAME})"
    return {
        f"{offset_fn}_{n}": F.expr(
            f"coalesce(IF(is_text, {build_neighbour_sql('NOT is_text', n)}, {build_neighbour_sql('is_text', n)}), {boundary})"
        )
        for n in range(1, _NEIGHBOURS + 1)
    }


def _can_diverge_at_position(neighbours: Sequence[str]) -> Column:
    """Check whether a neighbour, or any variant beyond them, can first differ from this variant at ``position``."""
    exclusive_prefix = F.expr("left(rest, position - 1)")
    inclusive_prefix = F.expr("left(rest, position)")
    *nearer, farthest = neighbours
    can_diverge = F.startswith(farthest, exclusive_prefix)
    for neighbour in reversed(nearer):
        can_diverge = F.startswith(neighbour, exclusive_prefix) & (
            ~F.startswith(neighbour, inclusive_prefix) | can_diverge
        )
    return can_diverge


def _expand_deletions(variants: DataFrame) -> DataFrame:
    """Keep each variant and add those with one more deletion, at or after the last deletion position in ``gaps``."""
    preceding = _get_opposite_side_neighbours("lag", "first")
    following = _get_opposite_side_neighbours("lead", "last")
    position = F.col("position")
    deletions = F.col("gaps")
    last_deletion = F.coalesce(F.array_max(deletions), F.lit(1))
    is_unchanged = position < last_deletion
    return (
        variants.repartitionByRange("rest")
        .withColumn("stretch", F.spark_partition_id())
        .withColumns(preceding | following)
        .withColumn(
            "position", F.explode(F.sequence(last_deletion - 1, F.length("rest")))
        )
        .filter(
            is_unchanged
            | _can_diverge_at_position(list(preceding))
            | _can_diverge_at_position(list(following))
        )
        .withColumn(
            "rest",
            F.when(is_unchanged, F.col("rest")).otherwise(
                F.overlay("rest", F.lit(""), position, 1)
            ),
        )
        .withColumn(
            "gaps",
            F.when(is_unchanged, deletions).otherwise(
                F.concat(deletions, F.array(position))
            ),
        )
        .select(*variants.columns)
    )


def find_closest_matches(
    texts: DataFrame, candidates: DataFrame, max_distance: int
) -> DataFrame:
    """Return each text's closest candidate within ``max_distance`` edits, with the edit ``distance``.

    Both inputs must have a single column of distinct strings. Ties go to the smallest candidate, and
    unmatched texts are omitted.
    """
    (text_col,), (candidate_col,) = texts.columns, candidates.columns
    combined = texts.withColumn("is_text", F.lit(True)).union(
        candidates.withColumn("is_text", F.lit(False))
    )
    variants = combined.toDF("string", "is_text").selectExpr(
        "*", "reverse(string) AS rest", "array()::array<int> AS gaps"
    )
    for _ in range(max_distance):
        variants = _expand_deletions(variants)
    variants = checkpoint(variants)
    text_variants = variants.filter("is_text").select(
        "rest", F.col("string").alias(text_col)
    )
    # Candidates that differ only at their deleted positions need the same edits, so keep only the smallest.
    candidate_variants = first_per_key(
        variants.filter("NOT is_text").repartition("rest"), ["rest", "gaps"], ["string"]
    )
    candidate_variants = candidate_variants.select(
        "rest", F.col("string").alias(candidate_col)
    )
    # The optimiser underestimates sizes after explode, so hint a sort-merge join to prevent a broadcast.
    return (
        text_variants.join(candidate_variants.hint("merge"), "rest")
        .withColumn("distance", F.levenshtein(text_col, candidate_col, max_distance))
        .filter(F.col("distance") >= 0)
        .groupBy(text_col)
        .agg(F.min(F.struct("distance", candidate_col)).alias("best"))
        .select(text_col, f"best.{candidate_col}", "best.distance")
    )
