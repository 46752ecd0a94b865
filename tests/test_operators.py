"""Tests comparing the shared operators with pure Python reference implementations on multi-partition data."""

import random
import statistics
from decimal import Decimal
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from erario.operators import clustering
from erario.operators.calendar import cross_join_periods
from erario.operators.clustering import with_clusters
from erario.operators.components import connected_components
from erario.operators.constraints import conform_to_schema
from erario.operators.edit_distance import find_closest_matches
from erario.operators.groups import filter_with_fallback
from erario.operators.neighbours import find_nearest_neighbours
from erario.operators.ordering import (
    compute_exact_medians,
    with_global_row_number,
    with_offsets,
    with_previous_value,
    with_rank,
    with_row_number,
)
from erario.operators.regression import fit_two_way_fixed_effects, with_fitted_values
from erario.operators.upsert import upsert
from erario.tables import ACCOUNTS
from tests import brute_force
from tests.builders import make_df
from tests.support import collect_sorted_rows

_random_choice = random.Random(7).choice

# Skew the data toward one group, and one value within it, so that both span several range partitions.
SCORES = [
    (
        n,
        _random_choice(["hot"] * 6 + ["a", "z", None]),
        _random_choice([5] * 8 + list(range(10))),
    )
    for n in range(400)
]


@pytest.fixture
def scores(scattered_spark):
    return make_df(
        scattered_spark, "id int, team string, score int", SCORES
    ).repartition(5)


def _get_team_scores(team):
    return [(score, n) for n, row_team, score in SCORES if row_team == team]


def test_global_row_numbers_are_consecutive(scores):
    numbered_df, count = with_global_row_number(
        scores, "number", ["score", "id"], first=10**10
    )
    sorted_rows = sorted(SCORES, key=lambda row: (row[2], row[0]))
    assert count == len(SCORES)
    assert collect_sorted_rows(numbered_df, "number", "id") == [
        (10**10 + index, row[0]) for index, row in enumerate(sorted_rows)
    ]


def test_row_numbers_restart_in_each_group(scores):
    expected = [
        (n, sorted(_get_team_scores(team)).index((score, n)) + 1)
        for n, team, score in SCORES
    ]
    assert (
        collect_sorted_rows(
            with_row_number(scores, "number", ["score", "id"], ["team"]), "id", "number"
        )
        == expected
    )


def test_ties_share_a_rank_across_partitions(scores):
    expected = [
        (n, 1 + sum(other > score for other, _ in _get_team_scores(team)))
        for n, team, score in SCORES
    ]
    assert (
        collect_sorted_rows(
            with_rank(scores, "rank", "score", ["team"], ["id"]), "id", "rank"
        )
        == expected
    )


def test_ranks_are_stable_after_shuffle_output_loss(scores):
    ranked_df = with_rank(scores, "rank", "score", ["team"], ["id"])
    before = set(ranked_df.collect())
    spark_env = scores.sparkSession.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(ranked_df.collect()) == before


def test_previous_values_are_found_across_partitions(scores):
    expected = [
        (n, max((m for _, m in _get_team_scores(team) if m < n), default=None))
        for n, team, _ in SCORES
    ]
    assert (
        collect_sorted_rows(
            with_previous_value(scores, "previous", "id", ["team"]), "id", "previous"
        )
        == expected
    )


def test_medians_are_exact(scores):
    values_df = scores.withColumn("value", F.col("id") * F.col("score"))
    medians_df = compute_exact_medians(values_df, "median", "value", ["team"], ["id"])
    expected = {
        team: statistics.median(score * n for score, n in _get_team_scores(team))
        for team in ("hot", "a", "z", None)
    }
    assert dict(medians_df.collect()) == expected


def test_filter_falls_back_per_group_or_globally(spark):
    df = make_df(spark, "team string, n int", [("a", 1), ("a", 2), (None, 3)])
    assert collect_sorted_rows(filter_with_fallback(df, F.col("n") == 1, ["team"])) == [
        (None, 3, True),
        ("a", 1, False),
    ]
    assert collect_sorted_rows(filter_with_fallback(df, F.col("n") == 1, []), "n") == [
        (1,)
    ]
    assert filter_with_fallback(df, F.col("n") == 9, []).count() == 3


def test_cross_join_periods_repeats_rows_once_per_distinct_period(spark):
    cities_df = make_df(spark, "city int", [(1,), (2,)])
    years_df = make_df(spark, "ano int", [(2021,), (2022,), (2021,)])
    assert collect_sorted_rows(cross_join_periods(cities_df, years_df)) == [
        (1, 2021),
        (1, 2022),
        (2, 2021),
        (2, 2022),
    ]


@pytest.mark.parametrize(
    ("options", "first", "second"),
    [
        ({}, (1, None, None, 5), (2, "late", True, 4)),
        ({"skip_nulls": True}, (1, "a", None, 5), (2, "late", True, 4)),
        ({"version": "seq"}, (1, None, None, 5), (2, "b", True, 9)),
    ],
)
def test_upsert_updates_only_supplied_columns(spark, options, first, second):
    stored_df = make_df(
        spark,
        "k int, name string, flag boolean, seq int",
        [(1, "a"), (2, "b", True, 9), (None, "c")],
    )
    updates_df = make_df(
        spark,
        "k int, name string, seq int",
        [(1, None, 5), (2, "late", 4), (3, "new", 1)],
    )
    merged_df = upsert(
        stored_df, updates_df, ["k"], defaults={"flag": "false"}, **options
    )
    assert collect_sorted_rows(merged_df) == [
        (None, "c", None, None),
        first,
        second,
        (3, "new", False, 1),
    ]


def test_conform_to_schema_fills_defaults_and_enforces_required_columns(spark):
    accounts_df = make_df(
        spark, "nome_conta string, cod_conta int, extra int", [("Creche", 11, 0)]
    )
    assert collect_sorted_rows(conform_to_schema(accounts_df, ACCOUNTS)) == [
        ("11", "Creche", *[False] * 6)
    ]
    with pytest.raises(ValueError, match="nome_conta"):
        conform_to_schema(accounts_df.drop("nome_conta"), ACCOUNTS)


def test_connected_components_on_path_star_and_cycle_graphs(spark):
    path_nodes = random.Random(1).sample(range(100, 220), 120)
    edges = [
        *pairwise(path_nodes),
        *((999, n) for n in range(300, 400)),
        (1, 2),
        (2, 3),
        (3, 1),
        (2, 1),
        (7, 7),
    ]
    expected = {
        node: min_node
        for node, min_node in brute_force.components(edges).items()
        if node != min_node
    }
    assert (
        dict(connected_components(make_df(spark, "a int, b int", edges)).collect())
        == expected
    )


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_closest_matches_agree_with_brute_force_search(scattered_spark, max_distance):
    spark = scattered_spark
    rng = random.Random(max_distance)

    def make_random_word():
        middle = "".join(rng.choices("abAé𝔸_", k=rng.randrange(7)))
        prefix = rng.choice(["", "escola_", "escla_", "obras_da_escola_"])
        return prefix + middle + rng.choice(["", "_sul", "_su"])

    texts = {make_random_word() for _ in range(250)}
    candidates = {make_random_word() for _ in range(120)} | {""}
    matches_df = find_closest_matches(
        make_df(spark, "text string", zip(texts)),
        make_df(spark, "code string", zip(candidates)),
        max_distance,
    )
    expected = {
        text: brute_force.find_closest_match(text, candidates, max_distance)
        for text in texts
    }
    assert collect_sorted_rows(matches_df) == sorted(
        (text, *match) for text, match in expected.items() if match[0] is not None
    )


def test_nearest_neighbours_with_duplicates_dense_cluster_outliers_and_small_groups(
    scattered_spark,
):
    rng, max_coord = random.Random(3), 2**20 - 1
    locations = [(1, 500, 500, 500)] * 120
    locations += [
        (1, *(2**19 + rng.randrange(-4, 4) for _ in "xyz")) for _ in range(150)
    ]
    locations += [(1, *(rng.randrange(max_coord) for _ in "xyz")) for _ in range(80)]
    locations += [
        (1, 0, 0, 0),
        (1, max_coord, max_coord, max_coord),
        (2, 0, 0, 0),
        (2, max_coord, max_coord, max_coord),
        (2, 0, 0, 0),
        (3, 9, 9, 9),
    ]
    rng.shuffle(locations)
    points = [(n, *location) for n, location in enumerate(locations)]
    points_df = make_df(
        scattered_spark, "id int, year int, x long, y long, z long", points
    )
    neighbours_df = find_nearest_neighbours(points_df, "id", ["year"], 5)
    expected = brute_force.nearest(points, 5)
    assert (
        collect_sorted_rows(
            neighbours_df,
            "id",
            "year",
            "neighbour_order",
            "neighbour.id",
            "squared_distance",
        )
        == expected
    )


def test_fitted_values_with_collinear_or_constant_features_and_too_few_rows(
    scattered_spark,
):
    rng = np.random.default_rng(5)
    sizes = {"full": 40, "collinear": 20, "flat": 9, "two": 2, "one": 1}
    groups = {name: rng.normal(7, 1, (size, 4)) for name, size in sizes.items()}
    groups["collinear"][:, 2] = (
        3 * groups["collinear"][:, 0] - groups["collinear"][:, 1]
    )
    groups["flat"][:, 0] = 0.1
    rows = [
        (name, n, *map(float, row))
        for name, values in groups.items()
        for n, row in enumerate(values)
    ]
    df = make_df(
        scattered_spark,
        "name string, n int, a double, b double, c double, y double",
        rows,
    ).repartition(3)
    fitted = collect_sorted_rows(
        with_fitted_values(df, "fit", "y", ["a", "b", "c"], ["name"]),
        "name",
        "n",
        "fit",
    )
    for name, values in groups.items():
        expected = brute_force.predict_least_squares(values[:, :3], values[:, 3])
        assert [fit for group, _, fit in fitted if group == name] == pytest.approx(
            expected, abs=1e-9
        )


def test_fixed_effects_on_unbalanced_disconnected_and_saturated_panels(spark):
    rng = random.Random(2)
    unit_periods = [
        (unit, period)
        for unit in range(30)
        for period in range(4)
        if rng.random() < 0.7
    ]
    panels = {
        "unbalanced": [
            (u, p, rng.gauss(8, 1), rng.gauss(5, 1)) for u, p in unit_periods
        ],
        "repeated": [
            (u % 5, p, rng.gauss(8, 1), rng.gauss(5, 1)) for u, p in unit_periods
        ],
        "split": [
            (u, p + 10 * (u % 2), rng.gauss(8, 1), rng.gauss(5, 1))
            for u, p in unit_periods
        ],
        "additive": [
            (u, p, 8 + u / 7 + p / 3, rng.gauss(5, 1)) for u, p in unit_periods
        ],
        "single": [(u, 0, rng.gauss(8, 1), rng.gauss(5, 1)) for u in range(5)],
    }
    rows = [(name, *row) for name, panel in panels.items() for row in panel]
    result_df = fit_two_way_fixed_effects(
        make_df(spark, "group string, unit int, period int, x double, y double", rows)
    )
    identified = ("unbalanced", "repeated", "split")
    expected = {
        name: pytest.approx(brute_force.fit_fixed_effects_slope(panels[name]))
        for name in identified
    }
    assert dict(collect_sorted_rows(result_df, "group", "effect")) == expected | {
        "additive": None,
        "single": None,
    }


@pytest.mark.parametrize("n_distinct", [1, 4, 7])
def test_clustering_skewed_data_produces_no_empty_clusters(spark, n_distinct):
    values = [Decimal("0.1")] * 300 + [
        Decimal("0.1") + Decimal(10) ** (n - 4) for n in range(1, n_distinct)
    ]
    df = make_df(spark, "a decimal(9,4), b int", [(value, 3) for value in values])
    assignments = set(
        collect_sorted_rows(with_clusters(df, "group", ["a", "b"], 6), "a", "group")
    )
    assert len(assignments) == n_distinct
    assert {cluster for _, cluster in assignments} == set(range(min(6, n_distinct)))


def test_offsets_accumulate_across_partitions(scattered_spark):
    df = make_df(scattered_spark, "id int, size long", [(n, n % 4) for n in range(100)])
    offsets_df, total = with_offsets(df, "offset", "size", ["id"])
    assert collect_sorted_rows(offsets_df, "id", "offset") == [
        (n, sum(earlier % 4 for earlier in range(n))) for n in range(100)
    ]
    assert total == 150


def test_cross_join_periods_handles_large_calendars(spark):
    assert (
        cross_join_periods(spark.range(2), spark.range(100_000).toDF("period")).count()
        == 200_000
    )


def test_clustering_iterates_until_every_point_is_assigned_to_its_nearest_centroid(
    spark, monkeypatch
):
    monkeypatch.setattr(clustering, "_MLLIB_ITERATIONS", 0)
    monkeypatch.setattr(clustering, "_TOLERANCE", 1e-9)
    rows = collect_sorted_rows(
        with_clusters(spark.range(30).selectExpr("id * id AS x"), "group", ["x"], k=3)
    )
    centroids = {
        cluster: statistics.mean(x for x, other in rows if other == cluster)
        for _, cluster in rows
    }
    assert len(centroids) == 3
    assert all(
        abs(x - centroids[cluster])
        == min(abs(x - centroid) for centroid in centroids.values())
        for x, cluster in rows
    )
