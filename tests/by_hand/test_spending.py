from decimal import Decimal

from pytest import approx

from erario.plans.spending import annual, benchmarks, execution
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    PERIODS,
    PRICE_INDEX,
    REPORT_RESPONSES,
)
from tests.builders import (
    BIMESTER,
    COMMITTED,
    TOTAL,
    make_periods,
    cell,
    make_facts,
    pull,
)

CITY_ROWS = [
    (1, "Alfa", "SP", 10, "Pequeno"),
    (2, "Beta", "SP", 20, "Grande"),
    (3, "Gama", "MG", 8, "Pequeno"),
    (4, "Delta", "MG", 0, None),
]


def _make_star(*facts):
    return {
        FISCAL_FACTS: make_facts(*facts),
        PERIODS: make_periods(*range(2018, 2024)),
        CITIES: CITY_ROWS,
    }


def test_annual_spend_uses_latest_bimester_excluding_duplicates_and_parent_accounts(
    run,
):
    latest_facts = [
        *[(1, 202304, "ensino", "10")] * 2,
        (1, 202304, None, "-3"),
        (1, 202304, "educacao", "99"),
    ]
    other_facts = [
        (1, 202303, "ensino", "8"),
        (1, 202305, "ensino", "1", BIMESTER),
        (1, 202300, "ensino", "50"),
    ]
    inputs = _make_star(
        *latest_facts,
        *other_facts,
        (9, 202206, "ensino", "0"),
        (None, 202206, "ensino", "1")
    )
    assert run(annual.annual_education_spend, inputs) == [
        (1, 2023, 4, 2, 7, False),
        (9, 2022, 6, 1, 0, True),
    ]


def test_category_shares_rank_ties_equally_and_include_null_accounts_in_total(run):
    amounts = [
        (1, "a", "30"),
        (1, "b", "30"),
        (1, "c", "15"),
        (1, None, "25"),
        (2, "a", "1"),
        (2, "b", "-1"),
    ]
    inputs = _make_star(*((city, 202306, *rest) for city, *rest in amounts)) | {
        ACCOUNTS: [("a", "Creche")]
    }
    assert run(annual.category_shares, inputs) == [
        (1, 2023, "a", "Creche", 30, 0.3, 1),
        (1, 2023, "b", "b", 30, 0.3, 1),
        (1, 2023, "c", "c", 15, 0.15, 3),
        (2, 2023, "a", "Creche", 1, None, 1),
        (2, 2023, "b", "b", -1, None, 2),
    ]


def test_nominal_and_real_growth_require_consecutive_years(run):
    amounts = {
        201806: "0",
        201906: "100",
        202006: "150",
        202105: "1",
        202206: "90",
        202306: "45",
    }
    releases = [
        (2018, 50),
        (2019, 70),
        (2019, 100),
        (2020, 125),
        (2020, 0),
        (2022, 200),
        (2023, None),
    ]
    inputs = _make_star(
        *((1, period, "ensino", amount) for period, amount in amounts.items())
    )
    inputs[PRICE_INDEX] = [(n, *release) for n, release in enumerate(releases)]
    assert run(annual.spend_growth, inputs) == [
        (1, 2018, 0, None, None, 1, 0),
        (1, 2019, 100, 0, None, 2, 50),
        (1, 2020, 150, 100, 0.5, 3, approx(250 / 3)),
        (1, 2022, 90, None, None, 2, 120),
        (1, 2023, 45, 90, -0.5, 2, 67.5),
    ]
    assert run(annual.real_spend_growth, inputs) == [
        (1, 2018, 2022, 0, 0, None, None),
        (1, 2019, 2022, 100, 200, 0, None),
        (1, 2020, 2022, 150, 240, 200, approx(0.2)),
        (1, 2022, 2022, 90, 90, None, None),
        (1, 2023, 2022, 45, None, 90, None),
    ]


def test_per_capita_ranks_and_regional_totals(run):
    inputs = _make_star(
        *(
            (city, 202306, "ensino", amount)
            for city, amount in enumerate(["50", "100", "1", "7"], 1)
        )
    )
    assert run(benchmarks.per_capita_ranking, inputs) == [
        (1, 2023, "SP", "Pequeno", 50, 5, 1, 1, 1),
        (2, 2023, "SP", "Grande", 100, 5, 1, 1, 1),
        (3, 2023, "MG", "Pequeno", 1, Decimal("0.13"), 3, 2, 1),
    ]
    assert run(
        benchmarks.spend_rollup,
        inputs,
        "level",
        "uf",
        "porte_municipio",
        "n_cities",
        "spend",
        "per_capita",
    ) == [
        ("band", "ALL", "Grande", 1, 100, 5),
        ("band", "ALL", "Pequeno", 2, 51, approx(51 / 18)),
        ("band", "ALL", "unknown", 1, 7, None),
        ("nation", "ALL", "ALL", 4, 158, approx(151 / 38)),
        ("state", "MG", "ALL", 2, 8, 0.125),
        ("state", "SP", "ALL", 2, 150, 5),
        ("state_band", "MG", "Pequeno", 1, 1, 0.125),
        ("state_band", "MG", "unknown", 1, 7, None),
        ("state_band", "SP", "Grande", 1, 100, 5),
        ("state_band", "SP", "Pequeno", 1, 50, 5),
    ]


def test_budget_execution_pivots_stages_from_latest_successful_pull(run):
    cells = [
        cell("Creche", "100", "DOTAÇÃO ATUALIZADA"),
        cell("Creche", "80", COMMITTED),
        *[cell("Creche", "30")] * 2,
    ]
    cells += [
        cell("Creche", "9", BIMESTER),
        cell("Educação", "60", code=TOTAL),
        cell("Saúde", "5"),
    ]
    pulls = [
        pull(1, 1, [cell("Creche", "1")]),
        pull(2, 1, cells),
        pull(3, 1, [cell("Creche", "2")], status=500),
    ]
    assert run(execution.budget_execution, {REPORT_RESPONSES: pulls}) == [
        (1, 2023, 1, 100, 80, 60, None, 0.75)
    ]
