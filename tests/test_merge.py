"""Tests that merge mode produces the same data as replace mode while writing only what changed."""

import random
from collections import Counter
from decimal import Decimal

from erario.cli import main
from erario.plans.load.merge import find_changed_slices
from erario.plans.load.star import load_reports, load_star_merge
from erario.plans.maintenance.migration import import_tables
from erario.sources.store import Store
from erario.tables import (
    CITIES,
    FISCAL_FACTS,
    REJECTS,
    REPORT_RESPONSES,
    change_history_table,
)
from tests.builders import (
    CUMULATIVE,
    cell,
    entry,
    make_fact,
    make_df,
    json_line,
    page,
    pull,
)
from tests.support import collect_sorted_rows
from tests.test_buckets import (
    CITY_IDS,
    list_table_files,
    report,
    session_with_bucket_bytes,
)

HISTORY_TABLE = change_history_table(FISCAL_FACTS)


def merge(store, *responses):
    with store.transaction() as transaction:
        load_reports(
            transaction, make_df(store.spark, REPORT_RESPONSES, responses), "merge"
        )


def test_find_changed_slices_matches_multiset_difference(scattered_spark):
    rng = random.Random(3)

    def make_random_facts():
        stages = [CUMULATIVE, None]
        amounts = ["1", "-2.50"]
        return [
            make_fact(
                n, rng.randrange(150), rng.choice(amounts), stage=rng.choice(stages)
            )
            for n in range(220)
        ]

    stored = make_random_facts()
    incoming = make_random_facts()
    expected = []
    for city in range(150):
        old, new = (
            Counter(row[3:] for row in rows if row[1] == city)
            for rows in (stored, incoming)
        )
        if old != new:
            difference = sum(row[-1] for row in new.elements()) - sum(
                row[-1] for row in old.elements()
            )
            outcome = "new" if not old else "restated" if new else "emptied"
            expected.append(
                (
                    city,
                    202301,
                    old.total(),
                    (new - old).total(),
                    (old - new).total(),
                    difference,
                    outcome,
                )
            )
    assert {row[1] for row in stored} - {row[0] for row in expected}
    dfs = (make_df(scattered_spark, FISCAL_FACTS, rows) for rows in (stored, incoming))
    assert collect_sorted_rows(find_changed_slices(*dfs)) == expected


def test_merge_classifies_each_report_by_change_type(run):
    stored = [
        (1, "5", "creche"),
        (1, "7", "ensino"),
        (2, "5", "creche"),
        *2 * [(3, "5", "creche")],
        (4, "5", "creche"),
    ]
    responses = [
        pull(
            1, 1, [cell("Ensino", "7.00"), cell("Creche", "5"), cell("Creche", "1e30")]
        ),
        pull(2, 2, [cell("Creche", "5.01")]),
        pull(3, 3, [cell("Creche", "5")]),
        pull(4, 4, []),
        pull(5, 5, [cell("Creche", "2")]),
        pull(6, 99, [cell("Creche", "2")]),
        pull(7, 1, [], status=500),
    ]
    tables = {
        CITIES: [(city, "Alfa", "SP") for city in range(1, 6)],
        FISCAL_FACTS: [make_fact(n, *row) for n, row in enumerate(stored)],
        REPORT_RESPONSES: responses,
    }
    assert run(
        load_star_merge,
        tables,
        "id_ibge",
        "outcome",
        "n_added",
        "n_removed",
        "difference",
        "n_written",
    ) == [
        (1, "unchanged", 0, 0, 0, 0),
        (2, "restated", 1, 1, Decimal("0.01"), 1),
        (3, "restated", 0, 1, -5, 1),
        (4, "emptied", 0, 1, -5, 0),
        (5, "new", 1, 0, 2, 1),
        (99, "unchanged", 0, 0, 0, 0),
    ]


def test_full_reload_rewrites_only_the_bucket_of_a_restated_report(spark, tmp_path):
    session = session_with_bucket_bytes(spark, 4000)
    store = Store(session, str(tmp_path))
    import_tables(
        store,
        {CITIES: make_df(session, CITIES, [(city, "Alfa", "SP") for city in CITY_IDS])},
    )
    merge(store, *(report(city, city) for city in CITY_IDS))
    facts = collect_sorted_rows(store.read(FISCAL_FACTS))
    folders = set(store.snapshot().folders(FISCAL_FACTS))

    merge(
        store,
        *(report(1000 + city, city, "9" if city == 7 else "1") for city in CITY_IDS),
    )
    assert (
        len(folders) > 1 == len(folders - set(store.snapshot().folders(FISCAL_FACTS)))
    )
    assert collect_sorted_rows(store.read(FISCAL_FACTS))[:-2] == [
        row for row in facts if row[1] != 7
    ]
    assert collect_sorted_rows(store.read(HISTORY_TABLE).filter("version = 3")) == [
        (3, 7, 202301, 1007, "restated", 2, 2, 2, 16)
    ]


def test_unchanged_streamed_report_writes_no_facts_but_is_validated_and_supersedes_older_ones(
    spark, store, tmp_path
):
    def land_and_refresh(file_name, **feeds):
        for feed, response in feeds.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / file_name).write_text(json_line(response))
        main(["refresh", str(tmp_path), store.root, "--mode", "merge"])

    land_and_refresh(
        "1.jsonl",
        entes=page(1, [entry(1, "Alfa")]),
        rreo=pull(1, 1, [cell("Creche", "5")]),
    )
    initial_files = list_table_files(store, FISCAL_FACTS)
    land_and_refresh(
        "2.jsonl", rreo=pull(3, 1, [cell("Creche", "5"), cell("Creche", "1e30")])
    )
    land_and_refresh("3.jsonl", rreo=pull(2, 1, [cell("Creche", "4")]))
    assert list_table_files(store, FISCAL_FACTS) == initial_files
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato", "valor") == [(1, 5)]
    assert collect_sorted_rows(store.read(REJECTS), "load_seq") == [(3,)]

    main(["changes", store.root, "--output", f"{tmp_path}/changes"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/changes"), "load_seq", "outcome"
    ) == [(1, "new")]
