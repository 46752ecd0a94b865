from decimal import Decimal

from pytest import approx

from erario.plans.compliance import minimums, scorecard, unit_costs
from erario.plans.compliance.audit_load import audit_responses
from erario.sources.exports import working_copy
from erario.tables import (
    ACCOUNTS,
    CITIES,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    INDICATORS,
    PERIODS,
    REGISTRY_RESPONSES,
    REJECTS,
    REPORT_RESPONSES,
    SCHOOL_CENSUS,
)
from tests.builders import (
    BIMESTER,
    REVENUE,
    make_periods,
    cell,
    make_df,
    make_indicators,
    make_facts,
    pull,
    write_export,
)
from tests.support import collect_sorted_rows

FLAGS_BY_ACCOUNT = {
    "impostos": ["is_base_receita_25"],
    "ensino": ["is_despesa_mde"],
    "magisterio": ["is_despesa_mde", "is_fundeb_70", "is_gasto_pessoal"],
    "saude": ["is_despesa_saude"],
    "abrigo": ["is_bloco_assistencia", "is_gasto_pessoal"],
    "sem_revisao": [],
}


def _make_star(fiscal_rows, complementary_rows):
    return {
        ACCOUNTS: [
            {"cod_conta": key, "nome_conta": key} | dict.fromkeys(flags, True)
            for key, flags in FLAGS_BY_ACCOUNT.items()
        ],
        PERIODS: make_periods(*range(2017, 2024)),
        FISCAL_FACTS: make_facts(*fiscal_rows),
        COMPLEMENTARY_FACTS: make_facts(*complementary_rows),
    }


def _make_spend_and_tax_star(*rows):
    """Build star schema test data from ``(city_id, period, spent, taxes)`` tuples."""
    fiscal_rows = [
        (city_id, period, "ensino", spent) for city_id, period, spent, _ in rows
    ]
    return _make_star(
        fiscal_rows,
        [
            (city_id, period, "impostos", taxes, REVENUE)
            for city_id, period, _, taxes in rows
        ],
    )


def test_education_minimum_boundary_values(run):
    cases = [
        ("25", "100"),
        ("24.99", "100"),
        ("25", "100.02"),
        ("25", "100.01"),
        ("5", "0"),
        ("5", "-1"),
    ]
    star = _make_spend_and_tax_star(
        *((city_id, 202306, *case) for city_id, case in enumerate(cases))
    )
    assert run(
        minimums.education_minimum, star, "id_ibge", "ratio", "compliant", "shortfall"
    ) == [
        (0, 0.25, True, 0),
        (1, 0.2499, False, Decimal("0.01")),
        (2, approx(25 / 100.02), False, Decimal("0.01")),
        (3, approx(25 / 100.01), False, 0),
        (4, None, None, None),
        (5, None, None, None),
    ]


def test_audits_deduplicate_and_use_latest_bimester_across_fact_tables(run):
    fiscal_rows = [
        (1, 202302, "ensino", "9"),
        *[(1, 202303, "ensino", "30")] * 2,
        (1, 202304, "ensino", "7", BIMESTER),
    ]
    fiscal_rows += [
        (1, 202303, "sem_revisao", "5"),
        (1, 202303, "unknown", "5"),
        (2, 202302, "ensino", "50"),
    ]
    star = _make_star(
        fiscal_rows,
        [(city_id, 202303, "impostos", "100", REVENUE) for city_id in (1, 2, None)],
    )
    expected = [(1, 2023, 3, 30, 100, 0.3, True, 0), (2, 2023, 3, 0, 100, 0, False, 25)]
    assert run(minimums.education_minimum, star) == expected


def test_fundeb_minimum_health_minimum_and_spend_by_flag(run):
    fiscal_rows = [
        (1, 202306, "magisterio", "140"),
        (1, 202306, "despesa_fundeb", "999"),
    ]
    revenue_rows = [
        (1, 202306, "Receita_FUNDEB", "200", REVENUE),
        (1, 202306, "impostos", "100.10", REVENUE),
    ]
    star = _make_star(
        fiscal_rows,
        [*revenue_rows, (1, 202306, "saude", "15"), (1, 202306, "abrigo", "-4")],
    )
    assert run(minimums.fundeb_minimum, star) == [(1, 2023, 6, 140, 200, 0.7, True, 0)]
    assert run(minimums.health_minimum, star, "spent", "compliant", "shortfall") == [
        (15, False, Decimal("0.02"))
    ]
    assert run(minimums.spend_by_flag, star) == [(1, 2023, 6, -4, 136, 140)]


def test_shortfall_streak_ends_on_missing_compliant_or_incomplete_year(run):
    city_1_rows = [
        (1, 201706, "20"),
        (1, 201806, "15"),
        (1, 202006, "24"),
        (1, 202106, "25"),
        (1, 202206, "23"),
    ]
    city_2_rows = [(2, 202106, "0.01"), (2, 202205, "1"), (2, 202306, "10")]
    assert run(
        minimums.shortfall_streaks,
        _make_spend_and_tax_star(*((*row, "100") for row in city_1_rows + city_2_rows)),
    ) == [
        (1, 2017, 2018, 2, 15),
        (1, 2020, 2020, 1, 1),
        (1, 2022, 2022, 1, 2),
        (2, 2021, 2021, 1, Decimal("24.99")),
        (2, 2023, 2023, 1, 15),
    ]


def test_scorecard_includes_every_year_and_forward_fills_scores(run):
    star = _make_spend_and_tax_star((1, 202206, "30", "100")) | {
        PERIODS: make_periods(2020, 2022, 2023),
        CITIES: [(1, "Alfa", "SP")],
        INDICATORS: make_indicators((1, 2021, 9, "5.5"), (1, 2022, 4)),
    }
    assert run(scorecard.city_year_scorecard, star) == [
        (1, 2020, "Alfa", "SP", None, None, None, None, None, 0, None, None),
        (1, 2022, "Alfa", "SP", 30, 7.5, True, None, False, 1, 5.5, 2021),
        (1, 2023, "Alfa", "SP", None, None, None, None, None, 0, 5.5, 2021),
    ]


def test_score_gains_are_grouped_by_compliant_years(run):
    cities = {
        1: ("30", "30", "5.0"),
        2: ("25", "25", "4.0"),
        3: ("10", "30", "3.5"),
        4: (None, "30", "9.0"),
    }
    spend_rows = [
        (n, p, spent, "100")
        for n, row in cities.items()
        for p, spent in zip((202006, 202106), row)
        if spent
    ]
    scores = [
        score
        for city_id, row in cities.items()
        for score in ((city_id, 2019, 1, "4.0"), (city_id, 2021, 1, row[2]))
    ]
    star = _make_spend_and_tax_star(*spend_rows) | {
        INDICATORS: make_indicators(*scores)
    }
    assert run(scorecard.compliance_vs_ideb_gain, star) == [
        (2021, 1, 1, 0, 4, -0.5),
        (2021, 2, 2, 1, 4, 0.5),
    ]


def test_unit_costs_are_null_for_years_without_loaded_expenses(run):
    complementary_rows = [
        (1, 202306, "saude", "10"),
        (1, 202306, "abrigo", "1"),
        (3, 202306, "impostos", "5", REVENUE),
    ]
    indicator_values = {
        "ano": 2023,
        "familias_cadastro_unico": 8,
        "total_servidores_ativos": 0,
    }
    star = _make_star([(2, 202306, "magisterio", "7")], complementary_rows) | {
        CITIES: [(city_id, "Alfa", "SP", 3) for city_id in (1, 2, 3)],
        INDICATORS: [
            {"id_desempenho": city_id, "id_ibge": city_id, **indicator_values}
            for city_id in (1, 2)
        ],
    }
    assert run(unit_costs.service_unit_costs, star) == [
        (1, 2023, Decimal("3.33"), None, Decimal("0.13"), None),
        (2, 2023, None, None, None, None),
        (3, 2023, None, None, None, None),
    ]


def test_teacher_costs_include_schools_without_valid_enrolment(run):
    schools = [
        (1, 2023, 1, "Municipal", 40, 2),
        (2, 2023, 1, "Municipal", None, 5),
        (3, 2023, 1, "Municipal", -1, 3),
    ]
    schools += [
        schools[0],
        (4, 2023, 1, "Estadual", 9, 9),
        (5, 2023, 2, "Municipal", None, 4),
    ]
    star = _make_star(
        [(1, 202306, "magisterio", "1000"), (2, 202306, "ensino", "5")], []
    ) | {SCHOOL_CENSUS: schools}
    assert run(unit_costs.teacher_costs, star) == [
        (1, 2023, 10, 20, 1000, 100),
        (2, 2023, 4, None, None, None),
    ]


def test_audit_load_preserves_reviewed_flags_and_unaffected_facts(spark, tmp_path):
    existing_facts = [
        (1, 202206, "impostos", "80", REVENUE),
        (1, 202306, "impostos", "1", REVENUE),
        (2, 202306, "saude", "1"),
    ]
    star = _make_star([], existing_facts) | {
        CITIES: [(1, "Alfa", "SP"), (2, "Beta", "SP")],
        ACCOUNTS: [
            ("impostos", "Impostos antigos"),
            ("creche", "Creche", False, False),
        ],
    }
    cells = [
        cell("Creche", "9"),
        cell("Ensino", "20"),
        cell("Impostos", "100", REVENUE),
    ]
    pulls = [
        pull(1, 1, cells, (2023, 6)),
        pull(2, 2, [], (2023, 6)),
        pull(3, 9, [cell("Hospital", "1")]),
    ]
    pulls.append(pull(4, 2, [cell("Saúde", "3")], (2024, 1)))
    store = working_copy(spark, write_export(tmp_path, star))
    audit_results = audit_responses(
        store,
        (
            make_df(spark, REGISTRY_RESPONSES, []),
            make_df(spark, REPORT_RESPONSES, pulls),
        ),
    )
    assert collect_sorted_rows(
        audit_results,
        "id_ibge",
        "ano",
        "tax_base",
        "education_spent",
        "education_ok",
        "health_spent",
    ) == [
        (1, 2022, 80, 0, False, 0),
        (1, 2023, 100, 20, False, 0),
        (2, 2024, 0, 0, None, 3),
    ]
    assert collect_sorted_rows(store.read(COMPLEMENTARY_FACTS), "id_fato", "valor") == [
        (1, 80),
        (4, 100),
        (5, 3),
    ]
    assert collect_sorted_rows(store.read(ACCOUNTS), "nome_conta") == [
        ("Creche",),
        ("Ensino",),
        ("Impostos antigos",),
        ("Saúde",),
    ]
    assert collect_sorted_rows(store.read(REJECTS), "table_name", "reasons.rule") == [
        ("fato_complementar", ["unknown_reference"])
    ]
