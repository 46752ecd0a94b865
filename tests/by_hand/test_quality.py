from erario import tables
from erario.plans.quality import integrity, load_options, monitoring, reconciliation
from erario.tables import (
    CITIES,
    FISCAL_FACTS,
    INDICATORS,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
)
from tests.builders import (
    BIMESTER,
    COMMITTED,
    TOTAL,
    make_periods,
    cell,
    entry,
    make_indicators,
    make_facts,
    page,
    pull,
)


def _make_report_pulls(*item_lists):
    """Build one report pull per item list, with city ids starting at 1."""
    return {
        REPORT_RESPONSES: [
            pull(city, city, items) for city, items in enumerate(item_lists, 1)
        ]
    }


def test_column_checks_report_all_city_and_fact_violations(run):
    entries = [
        entry(1, "x" * 100, "2147483647.9"),
        entry("2.9", None, "2147483648", "SPX", tax_id="1" * 15),
    ]
    assert run(
        integrity.check_city_columns,
        {REGISTRY_RESPONSES: [page(7, [*entries, entry("x", None)])]},
    ) == [
        (7, 1, "cnpj", 2, "too_long"),
        (7, 1, "nome_municipio", 2, "not_null"),
        (7, 1, "populacao", 2, "out_of_range"),
        (7, 1, "uf", 2, "too_long"),
    ]
    cells = [
        cell("Creche" + "x" * 94, "1"),
        cell("Creche" + "x" * 95, "1e18", "Despesas Liquidadas" + "." * 32),
    ]
    inputs = _make_report_pulls(cells, [cell("Creche", "1")]) | {
        CITIES: [(1, "Alfa", "SP")]
    }
    assert run(
        integrity.check_fact_columns,
        inputs,
        "load_seq",
        "item_pos",
        "column_name",
        "rule",
        "found_length",
    ) == [
        (1, 1, "cod_conta", "too_long", 101),
        (1, 1, "estagio_orcamentario", "too_long", 51),
        (1, 1, "valor", "out_of_range", None),
        (2, 0, "id_ibge", "unknown_reference", None),
    ]


def test_unique_key_check_reports_duplicates_per_feed(run):
    feeds = {
        REGISTRY_RESPONSES: [
            page(7, [entry(1, "Alfa"), entry(" 1.5", "Beta")]),
            page(8, [entry(1, "Alfa")]),
        ],
        tables.INDICATOR_LINES: [
            (1, "inse", "a", "1;Alfa;2021;4,5"),
            (2, "inse", "b", "01;Alfa;2021;ND"),
        ],
        tables.SCHOOL_CENSUS: [(5, 2021), (5, 2021), (5, 2022)],
        tables.TARGET_CITIES: [(3,), (3,), (3,), (4,)],
    }
    assert run(integrity.check_unique_keys, feeds) == [
        ("censo_escolas", "5|2021", 2),
        ("entity_responses", "7|1", 2),
        ("indicator_lines", "1|2021|nivel_socioeconomico_inse", 2),
        ("target_cities", "3", 3),
    ]


def test_reference_check_reports_orphan_keys_and_ignores_nulls(run):
    inputs = {
        CITIES: [(1, "Alfa", "SP")],
        PERIODS: make_periods(2023),
        tables.ACCOUNTS: [("ensino", "Ensino")],
        FISCAL_FACTS: make_facts(
            (None, None, None, "1"),
            (9, 202301, "Ensino", "1"),
            (9, 202301, "ensino", "1"),
        ),
        tables.COMPLEMENTARY_FACTS: make_facts((1, 199901, "ensino", "1")),
        INDICATORS: make_indicators((1, 2021), (8, 2021)),
    }
    assert run(integrity.check_references, inputs) == [
        ("fato_complementar", "id_tempo", "199901", 1, 1),
        ("fato_fiscal", "cod_conta", "Ensino", 1, 2),
        ("fato_fiscal", "id_ibge", "9", 2, 2),
        ("fato_indicadores_desempenho", "id_ibge", "8", 1, 2),
    ]


def test_indicator_coverage_is_zero_for_year_without_data(run):
    inputs = {
        CITIES: [(1, "Alfa", "SP"), (2, "Beta", "SP")],
        PERIODS: make_periods(2023),
        INDICATORS: make_indicators((1, 2022, 30), (2, 2022), (9, 2022, 30)),
    }
    rows = run(
        integrity.indicator_coverage,
        inputs,
        "ano",
        "dataset",
        "n_cities",
        "coverage",
        "due",
    )
    assert len(rows) == 2 * 9
    assert {row for row in rows if row[1] in ("censo", "ideb")} == {
        (2022, "censo", 1, 0.5, True),
        (2022, "ideb", 0, 0, False),
        (2023, "censo", 0, 0, True),
        (2023, "ideb", 0, 0, True),
    }


def test_load_funnel_classifies_each_outcome(run):
    loaded = [
        cell("Creche", "1"),
        cell("Creche", "0"),
        cell("Educação", "1", code=TOTAL),
    ]
    loaded.append(cell("Ensino", "1", COMMITTED))
    reports = _make_report_pulls(
        [],
        [cell("Creche", "1", code=None)],
        [cell("Saúde", "1")],
        [cell("Creche", "n/d")],
        loaded,
    )
    reports[REPORT_RESPONSES].append(pull(6, 6, loaded, status=503))
    assert [row[4:] for row in run(monitoring.load_funnel, reports)] == [
        (0, 0, 0, 0, "no_data"),
        (1, 1, 0, 0, "no_code_column"),
        (1, 1, 0, 0, "no_education_rows"),
        (1, 1, 1, 0, "no_valid_amounts"),
        (4, 3, 2, 1, "loaded"),
        (0, 0, 0, 0, "http_error"),
    ]


def test_schema_drift_groups_by_response_level_code_field(run):
    alternate_cell = cell(None, "12,50", code_field="co_conta")
    reports = _make_report_pulls(
        [cell("A", "0")],
        [cell("A", None)],
        [cell("A", "1"), alternate_cell],
        [alternate_cell],
        [{"valor": "1e3"}],
        [],
    )
    assert run(monitoring.feed_schema_drift, reports) == [
        (2023, 1, "both", 1, 2, 1, 1, 1),
        (2023, 1, "co_conta", 1, 1, 0, 1, 1),
        (2023, 1, "cod_conta", 2, 2, 0, 0, 1),
        (2023, 1, "none", 1, 1, 1, 1, 0),
    ]


def test_reconciles_declared_totals_with_detail_rows(run):
    details = [
        cell("Creche", "0.995"),
        cell("Ensino", "2", code=None),
        cell("Ensino", "7", BIMESTER),
    ]
    reports = _make_report_pulls(
        *(
            [*details, cell("Educação", total, code=f" {TOTAL}")]
            for total in ("3", "5")
        ),
        details,
    )
    expected = [(1, 2023, 1, 3, 3, 2, 0, True), (2, 2023, 1, 5, 3, 2, 2, False)]
    assert run(reconciliation.reconcile_totals, reports) == expected


def test_reconciles_only_consecutive_bimesters(run):
    amounts = {
        202301: ("10", "9"),
        202302: ("25", "15"),
        202303: ("30", "7"),
        202305: ("90", "1"),
    }
    facts = [
        row
        for period, (ytd, amount) in amounts.items()
        for row in ((1, period, "a", ytd), (1, period, "a", amount, BIMESTER))
    ]
    actual = run(
        reconciliation.reconcile_bimesters,
        {FISCAL_FACTS: make_facts(*facts * 2), PERIODS: make_periods(2023)},
    )
    assert actual == [(1, "a", 2023, 1, 10, 0, 9, 1), (1, "a", 2023, 3, 30, 25, 7, -2)]


def test_restatements_skip_failed_and_empty_pulls(run):
    before = [
        cell("Same", "1"),
        cell("Same", "1"),
        cell("Changed", "5"),
        cell("Removed", "3"),
    ]
    after = [
        cell(" Same\t", "2.001"),
        cell("Changed", "6"),
        cell("Removed", "n/d"),
        cell("Added", "0"),
    ]
    pulls = [
        pull(1, 1, before),
        pull(2, 1, []),
        pull(3, 1, after, status=500),
        pull(4, 1, after),
    ]
    columns = "load_seq", "previous_seq", "conta", "change", "old_value", "new_value"
    assert run(
        reconciliation.report_restatements, {REPORT_RESPONSES: pulls}, *columns
    ) == [
        (4, 1, "Added", "added", None, 0),
        (4, 1, "Changed", "changed", 5, 6),
        (4, 1, "Removed", "removed", 3, None),
    ]


def test_store_reconciliation_classifies_each_report_state(run):
    source_cell = cell("Creche", "5")
    stored_fact = (202301, "creche", "5")
    reports = _make_report_pulls(
        [source_cell],
        [source_cell],
        [],
        [source_cell],
        [source_cell, source_cell],
        [source_cell],
        [],
    )
    reports[REPORT_RESPONSES].append(pull(0, 3, [source_cell]))
    facts = make_facts(
        *((city, *stored_fact) for city in (1, 3, 4, 4, 5, 6, 9)),
        (6, 202301, None, "1"),
    )
    assert [
        row[3:]
        for row in run(
            reconciliation.reconcile_store_with_source, reports | {FISCAL_FACTS: facts}
        )
    ] == [
        (1, 1, 1, 0, 0, 5, 5, "equal"),
        (2, 1, 0, 1, 0, 5, 0, "not_loaded"),
        (3, 0, 1, 0, 1, 0, 5, "withdrawn"),
        (4, 1, 2, 0, 1, 5, 10, "repeated"),
        (5, 2, 1, 1, 0, 10, 5, "differs"),
        (6, 1, 2, 0, 1, 5, 6, "differs"),
        (7, 0, 0, 0, 0, 0, 0, "equal"),
    ]


def test_reconciles_annual_accounts_with_closing_bimester(run):
    annual = [(1, "a", "5"), (1, "a", "5"), (1, "b", "5"), (1, "c", "2"), (2, "a", "1")]
    facts = [
        (city, 202200, account, amount, "Despesas Liquidadas")
        for city, account, amount in annual
    ]
    facts += [
        (1, 202206, "a", "5"),
        (1, 202206, "b", "6"),
        (1, 202206, "c", "2", BIMESTER),
        (1, 202206, "d", "3"),
    ]
    assert run(
        reconciliation.reconcile_annual_accounts,
        {FISCAL_FACTS: make_facts(*facts), PERIODS: make_periods(2022)},
    ) == [
        (1, 2022, "a", 5, 5, 0, "agrees"),
        (1, 2022, "b", 5, 6, -1, "differs"),
        (1, 2022, "c", 2, None, 2, "annual_only"),
        (1, 2022, "d", None, 3, -3, "closing_only"),
    ]


def test_reports_impact_of_accent_folding_and_annex_filtering(run):
    accented_reports = _make_report_pulls(
        [cell("Educação", "10"), cell("Creche", "10")],
        [cell("Educação", "5", BIMESTER)],
    )
    expected = [
        (1, 2023, 1, "detail", 20, "detail", 10),
        (2, 2023, 1, "none", 0, "parent_half", 2.5),
    ]
    assert run(load_options.folded_education_total, accented_reports) == expected
    other_annex_cell = cell("Creche", "4", annex="RREO-Anexo 02")
    annex_reports = _make_report_pulls(
        [other_annex_cell, cell("Educação", "9", code=TOTAL)], [other_annex_cell]
    )
    expected = [(1, 1, 2023, 1, 1, 4, 1, 9), (2, 2, 2023, 1, 1, 4, 0, 0)]
    assert run(load_options.facts_by_source_annex, annex_reports) == expected
