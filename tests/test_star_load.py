"""End-to-end tests from star schema load to city pages, hand-checked on a synthetic registry and 20 report cells."""

import json
from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.operators.responses import EDUCATION_EXPENSES
from erario.plans.dashboard.pages import publish_pages
from erario.plans.dashboard.totals import (
    aggregate_city_sums,
    compute_comparison_totals,
    compute_headline_totals,
)
from erario.plans.load.backfill import BackfillStopped, backfill_star
from erario.plans.load.star import load_reports, load_star
from erario.plans.maintenance.deletes import (
    delete_accounts,
    delete_cities,
    delete_periods,
)
from erario.plans.maintenance.migration import import_tables
from erario.plans.maintenance.repair import deduplicate_facts
from erario.sources.store import Store
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    PERIODS,
    REGISTRY_RESPONSES,
    REJECTS,
    REPORT_RESPONSES,
)
from tests.builders import (
    BIMESTER,
    COMMITTED,
    INTRA,
    TOTAL,
    make_periods,
    cell,
    entry,
    make_fact,
    make_df,
    page,
    pull,
)
from tests.support import collect_sorted_rows

REGISTRY_ENTRIES = [
    entry(101, "Alfa", "19999"),
    entry(102, "Beta", "20000"),
    entry(103, "Gama", "99999.9"),
    entry(104, "Delta", "100000"),
    entry(105, "Épsilon", "749999"),
    entry(106, "Alfa", "750000", state="RS"),
    entry(107, "Zeta", "n/d"),
    entry(108, "Eta"),
    entry(35, "Estado", sphere="E"),
    entry("x", "Teta"),
]
REPORTS = {
    101: [
        cell(" Ensino Fundamental ", "600.00"),
        cell("Educação Infantil", "400.00"),
        cell("Educação Infantil", "150.00", BIMESTER),
        cell("Educação", "1000.00", code=TOTAL),
        cell("Ensino Fundamental", "900.00", COMMITTED),
        cell("Saúde", "500.00"),
        cell("1.1 - Creche", "-50.00"),
        cell("11 - Creche", "1.005"),
        cell("FUNDEB (70%)", "0"),
        cell("(-) MDE", "n/d"),
    ],
    102: [
        cell("Educação", "300.00", code=TOTAL),
        cell("Ensino Fundamental", "200.00", code=TOTAL),
        cell("Educação Infantil", "100.00", code=INTRA),
    ],
    103: [
        cell("Educação", "80.00", code=TOTAL, code_field="co_conta"),
        cell("Educação", "30.00", BIMESTER, TOTAL, code_field="co_conta"),
    ],
    104: [cell("Educação", "70.01", BIMESTER, TOTAL)],
    105: [cell("ENSINO FUNDAMENTAL", "40.00", BIMESTER)],
    106: [cell("Ensino Médio", "9.00"), None],
    107: [cell("FUNDEB (70%)", "0"), cell("Educação", "55.00", code=TOTAL)],
}


@pytest.fixture(scope="module")
def inputs(spark):
    registry_df = make_df(spark, REGISTRY_RESPONSES, [page(1, REGISTRY_ENTRIES)])
    reports_df = make_df(
        spark,
        REPORT_RESPONSES,
        [pull(city_id, city_id, cells) for city_id, cells in REPORTS.items()],
    )
    return registry_df, reports_df, spark.range(101, 108).toDF("id_ibge")


@pytest.fixture(scope="module")
def loaded(spark, inputs, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("star")))
    load_star(store, *inputs)
    return store


@pytest.fixture
def copy(loaded, store):
    import_tables(
        store,
        {
            table: loaded.read(table)
            for table in (CITIES, PERIODS, ACCOUNTS, FISCAL_FACTS)
        },
    )
    return store


def _get_city_sums(store):
    return aggregate_city_sums(store.read(FISCAL_FACTS), store.read(CITIES))


def _collect_headline_totals(store):
    return {
        name: (basis, float(total))
        for name, _, basis, total in compute_headline_totals(
            _get_city_sums(store)
        ).collect()
    }


def test_load_populates_dimensions_and_facts(loaded):
    assert collect_sorted_rows(
        loaded.read(CITIES), "id_ibge", "populacao", "porte_municipio"
    ) == [
        (101, 19999, "Muito Pequeno"),
        (102, 20000, "Pequeno"),
        (103, 99999, "Pequeno"),
        (104, 100000, "Médio"),
        (105, 749999, "Médio"),
        (106, 750000, "Grande"),
        (107, 0, "Muito Pequeno"),
    ]
    assert collect_sorted_rows(loaded.read(PERIODS)) == [
        (202301, 2023, 1, "1º Bimestre (RREO)")
    ]
    assert dict(
        collect_sorted_rows(loaded.read(ACCOUNTS), "cod_conta", "nome_conta")
    ) == {
        "11_creche": "1.1 - Creche",
        "_mde": "(-) MDE",
        "educao": "Educação",
        "educao_infantil": "Educação Infantil",
        "ensino_fundamental": "ENSINO FUNDAMENTAL",
        "ensino_mdio": "Ensino Médio",
        "fundeb_70": "FUNDEB (70%)",
    }
    expected_city_ids = [101] * 5 + [102] * 3 + [103, 103, 104, 105, 106]
    assert collect_sorted_rows(loaded.read(FISCAL_FACTS), "id_fato", "id_ibge") == list(
        enumerate(expected_city_ids, 1)
    )


def test_headline_totals_sum_accented_parent_account_with_child_accounts(loaded):
    assert _collect_headline_totals(loaded) == {
        "Alfa": ("detail", 960.01),
        "Beta": ("detail", 600),
        "Delta": ("none", 0),
        "Gama": ("detail", 80),
        "Épsilon": ("none", 0),
    }


def test_accent_folding_enables_parent_account_fallbacks(store, inputs):
    load_star(store, *inputs, selection=replace(EDUCATION_EXPENSES, fold_accents=True))
    assert _collect_headline_totals(store) == {
        "Alfa": ("detail", 960.01),
        "Beta": ("detail", 300),
        "Delta": ("parent_half", 35.005),
        "Gama": ("parent_cumulative", 80),
        "Épsilon": ("none", 0),
    }


def test_comparison_falls_back_only_when_no_city_has_details(loaded):
    no_details_df = _get_city_sums(loaded).filter(F.col("id_ibge").isin(104, 105))
    assert collect_sorted_rows(compute_comparison_totals(no_details_df)) == [
        ("Delta", True, Decimal("70.01")),
        ("Épsilon", True, 40),
    ]


def test_publishes_single_city_page_from_store(spark, loaded, tmp_path):
    headlines_df = publish_pages(spark, loaded.root, str(tmp_path), city_name="Alfa")
    assert collect_sorted_rows(headlines_df) == [
        (
            "Alfa",
            "Resultados de Alfa - Ano 2023",
            "19,999 hab",
            "Muito Pequeno",
            "R$ 960.01",
            4,
            Decimal("960.01"),
        )
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/categories"),
        "Categoria de Despesa",
        "Total (R$)",
    ) == [
        ("1.1 - Creche", Decimal("-48.99")),
        ("ENSINO FUNDAMENTAL", 600),
        ("Educação Infantil", 400),
        ("Ensino Médio", 9),
    ]
    comparison_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/comparison"),
        "Município",
        "Total Liquidado (R$)",
    )
    assert comparison_rows == [("Alfa", Decimal("960.01")), ("Beta", 600), ("Gama", 80)]


def test_deduplicate_facts_removes_duplicates_from_repeated_append(
    loaded, copy, inputs
):
    load_star(copy, *inputs)
    assert collect_sorted_rows(copy.read(FISCAL_FACTS), "id_fato") == list(
        zip(range(1, 27))
    )
    assert collect_sorted_rows(deduplicate_facts(copy), "n_copies") == [(2,)] * 13
    assert collect_sorted_rows(copy.read(FISCAL_FACTS)) == collect_sorted_rows(
        loaded.read(FISCAL_FACTS)
    )


def test_replace_mode_overwrites_only_reloaded_reports_and_records_rejects(
    spark, copy, inputs
):
    responses = [
        pull(201, 106, [cell("Creche", "1")]),
        pull(202, 106, [cell("Creche", "2"), cell("Creche " + "x" * 94, "1e18")]),
        pull(203, 101, []),
        pull(204, 102, [cell("Creche", "3")], status=500),
        pull(205, 999, [cell("Creche", "4")]),
    ]
    load_star(
        copy, inputs[0], make_df(spark, REPORT_RESPONSES, responses), mode="replace"
    )
    unchanged_facts = [
        (6, 102),
        (7, 102),
        (8, 102),
        (9, 103),
        (10, 103),
        (11, 104),
        (12, 105),
    ]
    assert collect_sorted_rows(copy.read(FISCAL_FACTS), "id_fato", "id_ibge") == [
        *unchanged_facts,
        (14, 106),
    ]
    rejects_df = copy.read(REJECTS)
    assert collect_sorted_rows(
        rejects_df, "table_name", "load_seq", "reasons.rule"
    ) == [
        ("dim_legislacao_contas", 202, ["too_long"]),
        ("fato_fiscal", 202, ["out_of_range", "too_long"]),
        ("fato_fiscal", 205, ["unknown_reference"]),
    ]
    assert (
        json.loads(rejects_df.filter(F.col("load_seq") == 205).first().record)[
            "id_ibge"
        ]
        == 999
    )


def test_replace_mode_with_overlapping_batches_matches_single_load(
    loaded, store, inputs
):
    registry_df, reports_df, targets_df = inputs
    for batch_filter in ("load_seq >= 103", "load_seq <= 104"):
        load_star(
            store,
            registry_df,
            reports_df.filter(batch_filter),
            targets_df,
            mode="replace",
        )
    for table in (CITIES, PERIODS, ACCOUNTS, FISCAL_FACTS):
        assert collect_sorted_rows(
            store.read(table).drop("id_fato")
        ) == collect_sorted_rows(loaded.read(table).drop("id_fato"))


@pytest.mark.parametrize("load", [load_star, backfill_star])
def test_stale_response_does_not_overwrite_newer_appended_response(
    spark, store, inputs, load
):
    load(
        store,
        inputs[0],
        make_df(
            spark,
            REPORT_RESPONSES,
            [pull(10, 101, [cell("Creche", "10")]), pull(11, 102, [])],
        ),
    )
    older_responses = [
        pull(city_id - 100, city_id, [cell("Creche", "5")])
        for city_id in (101, 102, 103)
    ]
    load_star(
        store,
        inputs[0],
        make_df(spark, REPORT_RESPONSES, older_responses),
        mode="replace",
    )
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_ibge", "valor") == [
        (101, 10),
        (103, 5),
    ]


@pytest.mark.parametrize(
    "remove",
    [
        lambda store: delete_cities(store, store.read(CITIES).filter("id_ibge = 102")),
        lambda store: delete_periods(store, store.read(PERIODS)),
        deduplicate_facts,
    ],
)
def test_deleted_fact_ids_are_not_reused(spark, store, remove):
    rows_by_table = {
        CITIES: [(101, "Alfa", "SP"), (102, "Beta", "SP")],
        PERIODS: make_periods(2023),
        FISCAL_FACTS: [make_fact(1, 102, "5"), make_fact(2, 102, "5")],
    }
    import_tables(
        store,
        {table: make_df(spark, table, rows) for table, rows in rows_by_table.items()},
    )
    remove(store)
    with store.transaction() as transaction:
        load_reports(
            transaction,
            make_df(spark, REPORT_RESPONSES, [pull(1, 101, [cell("Creche", "1")])]),
            "append",
        )
    assert collect_sorted_rows(
        store.read(FISCAL_FACTS).filter("id_ibge = 101"), "id_fato"
    ) == [(3,)]


def test_failed_load_raises_and_commits_nothing(spark, store, inputs):
    registry_df, reports_df, targets_df = inputs
    unreadable_df = reports_df.repartition(2).withColumn(
        "status", F.raise_error("disk gone").cast("int")
    )
    with pytest.raises(Exception, match="disk gone"):
        load_star(store, registry_df, unreadable_df, targets_df)
    assert store.snapshot().version == 0
    assert store.read(CITIES).count() == 0


def test_deletes_cascade_from_cities_and_periods_but_not_from_accounts(spark, copy):
    outcomes_df = delete_accounts(
        copy, make_df(spark, "cod_conta string", [("educao",), ("_mde",), ("unknown",)])
    )
    assert collect_sorted_rows(outcomes_df, "cod_conta", "n_facts", "outcome") == [
        ("_mde", 0, "deleted"),
        ("educao", 4, "blocked"),
    ]
    assert copy.read(ACCOUNTS).count() == 6
    delete_cities(copy, make_df(spark, "id_ibge long", [(101,)]))
    assert (copy.read(CITIES).count(), copy.read(FISCAL_FACTS).count()) == (6, 8)
    delete_periods(copy, make_df(spark, "id_tempo long", [(202301,)]))
    assert [copy.read(table).count() for table in (CITIES, PERIODS, FISCAL_FACTS)] == [
        6,
        0,
        0,
    ]


def test_backfill_resumes_after_stop_and_rerun_is_noop(spark, store, inputs, tmp_path):
    responses = [
        pull(9 - n, 101, [cell("Creche", str(n)), cell("Creche", "1e30")], (2023, n))
        for n in (1, 2, 3)
    ]
    backfill_args = (store, inputs[0], make_df(spark, REPORT_RESPONSES, responses))
    with pytest.raises(BackfillStopped):
        backfill_star(*backfill_args, should_stop=lambda period: period == "2023-2")
    assert list(tmp_path.glob("store/fato_fiscal/*/id_tempo=202302/*.parquet"))
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato", "valor") == [(1, 1)]

    processed_periods = []
    backfill_star(*backfill_args, should_stop=processed_periods.append)
    assert processed_periods == ["2023-2", "2023-3"]
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato", "valor") == [
        (1, 1),
        (2, 2),
        (3, 3),
    ]
    assert collect_sorted_rows(store.read(REJECTS), "load_seq") == [(6,), (7,), (8,)]

    paths_before = set(tmp_path.rglob("*"))
    backfill_star(*backfill_args)
    assert set(tmp_path.rglob("*")) == paths_before


def test_backfill_batches_periods_per_commit_and_assigns_ids_in_period_order(
    spark, store, inputs
):
    responses = [
        pull(
            9 - n,
            101,
            [cell("Creche", str(n))],
            (2023, n),
            status=500 if n == 2 else 200,
        )
        for n in range(1, 6)
    ]
    backfill_args = (store, inputs[0], make_df(spark, REPORT_RESPONSES, responses))
    with pytest.raises(BackfillStopped):
        backfill_star(
            *backfill_args,
            periods_per_commit=2,
            should_stop=lambda period: period == "2023-4",
        )
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato", "valor") == [(1, 1)]

    version_before = store.snapshot().version
    backfill_star(*backfill_args, periods_per_commit=3)
    assert store.snapshot().version == version_before + 1
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato", "valor") == [
        (1, 1),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
