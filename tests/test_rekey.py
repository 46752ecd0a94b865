"""Tests for migrating a store to accent-folded account keys."""

import pytest

from erario.cli import main
from erario.plans.dashboard.totals import education_total
from erario.plans.load.star import load_reports
from erario.plans.maintenance import rekey
from erario.plans.maintenance.migration import import_tables
from erario.plans.maintenance.rekey import (
    summarize_account_usage,
    migrate_to_folded_account_keys,
)
from erario.tables import (
    ACCOUNTS,
    CITIES,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    FOLDED_KEYS_MARKER,
    REPORT_RESPONSES,
)
from tests.builders import cell, make_fact, make_df, pull
from tests.support import collect_sorted_rows

MAX_LENGTH_KEY = "x" * 100
TABLES = {
    CITIES: [(1, "Alfa", "SP")],
    ACCOUNTS: [
        ("educao", " Educação\t", True, None, None),
        ("educacao", "Total em educação", False, False, None),
        ("mdio", "Médio"),
        ("medio", "Medioá"),
        (MAX_LENGTH_KEY, f"{MAX_LENGTH_KEY}é"),
        ("saúde_manual", "Saúde"),
    ],
    FISCAL_FACTS: [
        make_fact(1, 1, "100", "educao"),
        make_fact(2, 1, "60", "mdio"),
        make_fact(5, 1, "40", "medio"),
    ],
    COMPLEMENTARY_FACTS: [
        make_fact(1, 1, "1", "educacao"),
        make_fact(2, 1, "2", None, period=None),
        make_fact(3, 1, "3", "EDUCAO"),
    ],
}


@pytest.fixture
def filled(spark, store):
    import_tables(
        store, {table: make_df(spark, table, rows) for table, rows in TABLES.items()}
    )
    return store


def test_rekey_merges_accounts_remaps_facts_and_excludes_parent_from_totals(
    spark, filled
):
    assert collect_sorted_rows(education_total(spark, filled.root), "total_mde") == [
        (200,)
    ]
    key_mapping_df = migrate_to_folded_account_keys(filled)
    renamed_keys = {"educao": "educacao", "mdio": "medio", "medio": "medioa"}
    assert dict(collect_sorted_rows(key_mapping_df)) == {
        key: renamed_keys.get(key, key) for key, *_ in TABLES[ACCOUNTS]
    }
    assert [
        row[:5] + row[-3:]
        for row in collect_sorted_rows(
            summarize_account_usage(filled.snapshot(), key_mapping_df)
        )
    ] == [
        ("educacao", "Total em educação", True, False, None, 2, 2, 101),
        ("medio", "Médio", None, None, None, 1, 1, 60),
        ("medioa", "Medioá", None, None, None, 1, 1, 40),
        ("saúde_manual", "Saúde", None, None, None, 1, 0, 0),
        (MAX_LENGTH_KEY, f"{MAX_LENGTH_KEY}é", None, None, None, 1, 0, 0),
    ]
    for table in rekey.FACT_TABLES:
        assert collect_sorted_rows(filled.read(table)) == [
            (*row[:3], renamed_keys.get(row[3], row[3]), *row[4:])
            for row in TABLES[table]
        ]
    assert collect_sorted_rows(education_total(spark, filled.root), "total_mde") == [
        (100,)
    ]


def test_rekey_is_idempotent_and_later_loads_use_new_keys(spark, filled):
    main(["rekey", filled.root])
    version = filled.snapshot().version
    assert (
        migrate_to_folded_account_keys(filled).count(),
        filled.snapshot().version,
    ) == (0, version)
    with filled.transaction() as transaction:
        load_reports(
            transaction,
            make_df(spark, REPORT_RESPONSES, [pull(1, 1, [cell("Educação", "7")])]),
            "replace",
        )
    assert collect_sorted_rows(filled.read(FISCAL_FACTS), "id_fato", "cod_conta") == [
        (6, "educacao")
    ]


def test_failed_write_leaves_store_unchanged(filled, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("disk full")

    monkeypatch.setattr(rekey, "_repoint", raise_disk_full)
    with pytest.raises(OSError, match="disk full"):
        migrate_to_folded_account_keys(filled)
    assert FOLDED_KEYS_MARKER not in filled.snapshot().marks
    assert collect_sorted_rows(filled.read(ACCOUNTS), "cod_conta") == sorted(
        (key,) for key, *_ in TABLES[ACCOUNTS]
    )
