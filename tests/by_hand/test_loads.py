from erario import tables
from erario.plans.accounts.flags import classify_accounts
from erario.plans.accounts.keys import slug_collisions
from erario.plans.ingest.fetch import fetch_reports, missing_reports
from erario.plans.ingest.landing import audit_lines
from erario.plans.load.dimensions import registry_changes
from erario.plans.load.facts import build_other_expense_facts, build_revenue_facts
from erario.tables import CITIES, QUARANTINE, REGISTRY_RESPONSES, REPORT_RESPONSES
from tests.builders import (
    REVENUE,
    cell,
    entry,
    make_df,
    json_line,
    make_facts,
    page,
    pull,
)
from tests.support import collect_sorted_rows


def test_fetched_and_missing_reports(run):
    items = [cell("Creche", "1"), cell("Creche", None)]
    pulls = [
        pull(1, 1, items),
        pull(2, 2, []),
        pull(3, 2, items, status=429),
        pull(4, 3, items, status=500),
    ]
    star = {
        REPORT_RESPONSES: pulls,
        tables.TARGET_CITIES: [(1,), (1,), (2,), (3,), (4,), (5,)],
        tables.PERIODS: [(202300, 2023, 0, "anual"), (202301, 2023, 1, "primeiro")],
        tables.FISCAL_FACTS: make_facts((5, 202301, "ensino", "1")),
    }
    expected = [(200, 2, 1), (429, 0, 0), (500, 0, 0), (404, 0, 0), (404, 0, 0)]
    assert run(fetch_reports, star) == [
        (city_id, 2023, 1, *row) for city_id, row in enumerate(expected, 1)
    ]
    assert run(missing_reports, star) == [
        (2, 2023, 1, 2, 429, "empty"),
        (3, 2023, 1, 1, 500, "failed"),
        (4, 2023, 1, 0, None, "never_requested"),
    ]


def test_audit_lines_counts_each_line_once_and_quarantines_malformed_lines(
    spark, store
):
    valid_line = json_line(pull(1, 1, [cell("Creche", "1")] * 2))
    raw_lines = [
        " ",
        "{cut",
        '{"load_seq": 9}',
        valid_line,
        valid_line,
        json_line(pull(2, 1, [], status=500)),
    ]
    raw_lines.append(json_line(pull(3, 1, None)))
    lines_df = make_df(
        spark,
        tables.LANDED_LINES,
        [(n, "rreo", "a", text) for n, text in enumerate(raw_lines)],
    )
    assert collect_sorted_rows(audit_lines(store, lines_df)) == [
        ("rreo", "a", 7, 1, 1, 1, 1, 1, 1, 1, 2)
    ]
    assert collect_sorted_rows(store.read(QUARANTINE)) == [
        ("rreo", "a", raw_lines[2], "incomplete"),
        ("rreo", "a", "{cut", "corrupt"),
    ]


def test_registry_changes_reports_highest_priority_change_per_city(run):
    existing_cities = [
        (city_id, "Alfa", "SP", 1000, "Muito Pequeno") for city_id in range(2, 7)
    ]
    entries = [
        entry(1, "Nova"),
        entry(3, "ALFA", "20000"),
        entry(4, "Alfa", "20000"),
        entry(5, "Alfa", state="MG"),
    ]
    star = {
        CITIES: existing_cities,
        REGISTRY_RESPONSES: [
            page(1, [entry(6, "Antiga")]),
            page(2, [*entries, entry(6, "Alfa")]),
        ],
    }
    assert run(
        registry_changes, star, "id_ibge", "change", "old_name", "new_name", "new_band"
    ) == [
        (1, "new", None, "Nova", "Muito Pequeno"),
        (2, "unlisted", "Alfa", None, None),
        (3, "renamed", "Alfa", "ALFA", "Pequeno"),
        (4, "band", "Alfa", "Alfa", "Pequeno"),
        (5, "updated", "Alfa", "Alfa", "Muito Pequeno"),
    ]


def test_revenue_uses_all_pulls_and_other_expenses_use_latest_pull(run):
    def make_cells(amount):
        expense_cells = [
            cell("Hospital", amount, annex="RREO-Anexo 12"),
            cell("Pessoal do Ensino", "9"),
        ]
        return [
            cell("Cota-Parte FPM", amount, REVENUE),
            cell("Taxas", "9", REVENUE),
            *expense_cells,
        ]

    pulls = {
        REPORT_RESPONSES: [pull(1, 1, make_cells("10")), pull(2, 1, make_cells("11"))]
    }
    columns = ("cod_conta", "valor")
    assert run(build_revenue_facts, pulls, *columns) == [
        ("cotaparte_fpm", 10),
        ("cotaparte_fpm", 11),
    ]
    assert run(build_other_expense_facts, pulls, "anexo_origem", *columns) == [
        ("RREO-Anexo 12", "hospital", 11)
    ]


def test_keyword_rules_are_accent_sensitive_and_case_insensitive(run):
    accounts = [
        ("a", "FOLHA DO MAGISTÉRIO", *[False] * 6),
        ("b", "Saude", None, False, False, True, False, False),
    ]
    assert run(classify_accounts, {tables.ACCOUNTS: accounts}) == [
        ("a", "FOLHA DO MAGISTÉRIO", False, True, True, False, False, True, 3),
        ("b", "Saude", *[False] * 6, 2),
    ]


def test_slug_collisions_detects_distinct_labels_with_same_key(run):
    cells = [
        cell("1.1 - Creche", "1"),
        cell(" 1.1 - Creche\t", "1"),
        cell("11 - Creche", "1"),
        cell("Ensino", "1"),
    ]
    collisions = run(
        slug_collisions, {REPORT_RESPONSES: [pull(1, 1, cells), pull(2, 2, cells[:1])]}
    )
    assert collisions == [
        ("11_creche", "1.1 - Creche", 2, 3, 2),
        ("11_creche", "11 - Creche", 2, 1, 1),
    ]
