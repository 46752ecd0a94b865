from pytest import approx

from erario.plans.outcomes import costs, models, peers
from erario.tables import CITIES, FISCAL_FACTS, INDICATORS, PERIODS, SCHOOL_CENSUS
from tests.builders import make_periods, make_indicators, make_facts


def _make_city_cost_tables(*rows):
    """Build 2021 tables from ``(cost, score, socioeconomic index)`` rows, with city ids from 1 and two students each."""
    return {
        CITIES: [
            (city, "Alfa", "SP", 1, "Pequeno") for city in range(1, len(rows) + 1)
        ],
        PERIODS: make_periods(2021),
        FISCAL_FACTS: make_facts(
            *((city, 202106, "ensino", 2 * row[0]) for city, row in enumerate(rows, 1))
        ),
        INDICATORS: make_indicators(
            *((city, 2021, 2, *row[1:]) for city, row in enumerate(rows, 1))
        ),
    }


def test_cost_outliers_exceed_five_deviations_from_median(run):
    inputs = _make_city_cost_tables(*zip([89, 98, 99, 100, 100, 101, 102, 110, 111]))
    expected = [
        (1, 2021, "Pequeno", 89, 100, 2, "low"),
        (9, 2021, "Pequeno", 111, 100, 2, "high"),
    ]
    assert run(costs.cost_outliers, inputs) == expected


def test_efficiency_frontier_and_peer_comparison_by_socioeconomic_band(run):
    inputs = _make_city_cost_tables(
        (10, "6", "4.5"),
        (10, "6", "4.99"),
        (10, "5", "4.6"),
        (40, "3", "4.7"),
        (99, "1", "5"),
    )
    assert run(
        costs.efficiency_frontier,
        inputs,
        "id_ibge",
        "inse_band",
        "best_cost",
        "efficiency",
        "on_frontier",
    ) == [
        (1, 4.5, 10, 1, True),
        (2, 4.5, 10, 1, True),
        (3, 4.5, 10, 1, False),
        (4, 4.5, 10, 0.25, False),
        (5, 5, 99, 1, True),
    ]
    assert run(
        peers.peer_comparison,
        inputs,
        "id_ibge",
        "n_peers",
        "peer_mean",
        "peer_rank",
        "above_peers",
    ) == [
        (1, 4, 5, 1, True),
        (2, 4, 5, 1, True),
        (3, 4, 5, 3, False),
        (4, 4, 5, 4, False),
        (5, 1, 1, 1, False),
    ]


def test_linear_regression_of_score_on_cost(run):
    (regression,) = run(
        models.cost_vs_outcome,
        _make_city_cost_tables((10, "4"), (20, "6"), (30, "5"), (0, "9")),
    )
    assert regression == (
        2021,
        "iniciais",
        3,
        20,
        5,
        approx(0.05),
        approx(4),
        approx(0.5),
    )
    equal_costs = _make_city_cost_tables((10, "4"), (10, "6"))
    assert run(models.cost_vs_outcome, equal_costs) == [
        (2021, "iniciais", 2, 10, 5, None, None, None)
    ]
