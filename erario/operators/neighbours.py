"""Exact k-nearest-neighbour search in three dimensions, with cost linear in the number of points.

1. Among points at the same position, only the few with the lowest ids are candidate neighbours,
   and all of them have the same search results. Each position is therefore queried once.
2. The points adjacent to a position on a Z-order curve give a search radius guaranteed to contain
   enough neighbours: small where points are dense, large where they are sparse.
3. Each query is then joined to the cells its radius overlaps, on a grid with a matching cell size.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.operators.groups import join_group_summary
from erario.scratch import checkpoint

AXES = ("x", "y", "z")
COORDINATE_BITS = 20

_MAX_COORDINATE = (1 << COORDINATE_BITS) - 1
_MAX_SHARDS = 1024
# Approximate cost of a query on its own level's grid, relative to replicating one candidate.
_SEARCH_COST = 2


def _squared_distance(other: Column) -> Column:
    return sum(
        (F.col(axis) - other[axis]) * (F.col(axis) - other[axis]) for axis in AXES
    )


def _z_order() -> Column:
    """Interleave the bits of the three coordinates. Parsing binary digits as octal spaces them three bits apart."""
    return sum(
        F.shiftleft(F.conv(F.bin(axis), 8, 10).cast("bigint"), n)
        for n, axis in enumerate(AXES)
    )


def _with_search_radius(
    candidates: DataFrame, keys: Sequence[str], n_nearest: int
) -> DataFrame:
    """Add a ``radius`` containing ``n_nearest`` candidates, and the ``level`` of the finest grid with cells that wide."""
    z_ordered = candidates.withColumn("curve", _z_order()).repartitionByRange(
        *keys, "curve"
    )
    window = (
        Window.partitionBy("stretch", *keys)
        .orderBy("curve")
        .rowsBetween(-n_nearest, n_nearest)
    )
    with_adjacent = z_ordered.withColumn("stretch", F.spark_partition_id()).withColumn(
        "around", F.collect_list(F.struct(*AXES)).over(window)
    )
    squared_radius = F.get(
        F.sort_array(F.transform("around", _squared_distance)), n_nearest - 1
    )
    radius = F.coalesce(F.ceil(F.sqrt(squared_radius)), F.lit(2 * _MAX_COORDINATE))
    return with_adjacent.select(*candidates.columns, radius.alias("radius")).withColumn(
        "level", F.length(F.bin("radius"))
    )


def _literal_map(entries: Mapping[int, int]) -> Column:
    return F.create_map(*(F.lit(n) for entry in entries.items() for n in entry)).cast(
        "map<int,int>"
    )


def _choose_grids(queries: DataFrame) -> tuple[Column, Column]:
    """Return map columns from query level to grid, and from grid to its number of shards per cell.

    Each grid replicates all candidates, so a level with few queries reuses a coarser grid, at eight
    times the candidates per level of difference. Coarse grids have dense cells but few queries, so
    those queries can be replicated across many shards cheaply.
    """
    queries_per_level = dict(queries.groupBy("level").count().collect())
    n_queries = sum(queries_per_level.values())
    grid_by_level = {}
    queries_per_grid = Counter()
    for level, n in sorted(queries_per_level.items(), reverse=True):
        needs_own_grid = (
            not queries_per_grid
            or n * _SEARCH_COST * 8 ** (min(queries_per_grid) - level) > n_queries
        )
        grid_by_level[level] = level if needs_own_grid else min(queries_per_grid)
        queries_per_grid[grid_by_level[level]] += n
    shards_by_grid = {
        grid: min(n_queries // (len(queries_per_grid) * n) + 1, _MAX_SHARDS)
        for grid, n in queries_per_grid.items()
    }
    return _literal_map(grid_by_level), _literal_map(shards_by_grid)


def _join_within_radius(
    queries: DataFrame, candidates: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Join each query to every ``neighbour`` within its radius."""
    grid_by_level, shards_by_grid = _choose_grids(queries)
    queries = queries.withColumn("level", grid_by_level[F.col("level")])

    def to_cell_index(coordinate: Column) -> Column:
        clamped = F.least(F.greatest(coordinate, F.lit(0)), F.lit(_MAX_COORDINATE))
        return F.call_function("shiftright", clamped, F.col("level"))

    indexed = candidates.select(
        *keys, "neighbour", F.explode(shards_by_grid).alias("level", "shards")
    )
    indexed = indexed.withColumns(
        {f"cell_{axis}": to_cell_index(F.col("neighbour")[axis]) for axis in AXES}
    )
    indexed = indexed.withColumn("shard", F.pmod(F.hash("neighbour"), "shards"))

    probes = queries.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), shards_by_grid[F.col("level")] - 1))
    )
    for axis in AXES:
        cell_range = F.sequence(
            to_cell_index(F.col(axis) - F.col("radius")),
            to_cell_index(F.col(axis) + F.col("radius")),
        )
        probes = probes.withColumn(f"cell_{axis}", F.explode(cell_range))

    # The optimiser underestimates sizes after explode, so hint a sort-merge join to prevent a broadcast.
    return (
        probes.join(
            indexed.hint("merge"),
            [*(f"cell_{axis}" for axis in AXES), "level", "shard", *keys],
        )
        .withColumn("squared_distance", _squared_distance(F.col("neighbour")))
        .filter(F.col("squared_distance") <= F.col("radius") * F.col("radius"))
    )


def find_nearest_neighbours(
    points: DataFrame, id_col: str, keys: Sequence[str], k: int
) -> DataFrame:
    """Pair each point with the ``k`` nearest other points in its group; ties go to the lower ``id_col``.

    ``points`` must have bigint columns ``x``, ``y`` and ``z``, each in ``[0, 2**20)``. The result adds
    a 1-based ``neighbour_order``, ``squared_distance``, and the ``neighbour`` row as a struct.
    """
    position_cols = [*keys, *AXES]
    # Fetch one extra, since a position's nearest candidates may include the query point itself.
    n_nearest = k + 1
    row_number = F.row_number().over(Window.partitionBy(*position_cols).orderBy(id_col))
    candidates = checkpoint(
        _with_search_radius(
            points.withColumn("seat", row_number).filter(F.col("seat") <= n_nearest),
            keys,
            n_nearest,
        )
    )
    queries = candidates.filter(F.col("seat") == 1).select(
        *position_cols, "radius", "level"
    )

    distance_order = [F.col("squared_distance"), F.col("neighbour")[id_col]]
    nearest = (
        _join_within_radius(
            queries,
            candidates.select(*keys, F.struct(*points.columns).alias("neighbour")),
            keys,
        )
        .withColumn(
            "place",
            F.row_number().over(
                Window.partitionBy(*position_cols).orderBy(*distance_order)
            ),
        )
        .filter(F.col("place") <= n_nearest)
        .groupBy(*position_cols)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "squared_distance", "neighbour"))
            ).alias("nearest")
        )
    )
    neighbours = F.slice(
        F.filter("nearest", lambda entry: entry["neighbour"][id_col] != F.col(id_col)),
        1,
        k,
    )
    return (
        join_group_summary(points, nearest, position_cols)
        .select(*points.columns, F.posexplode(neighbours).alias("index", "entry"))
        .withColumn("neighbour_order", F.col("index") + 1)
        .select(
            *points.columns,
            "neighbour_order",
            "entry.squared_distance",
            "entry.neighbour",
        )
    )
