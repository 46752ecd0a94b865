"""Tests for the delete commands on a store that also contains audit verdicts and change history."""

from erario.cli import main
from erario.plans.compliance.audit_load import AUDIT_VERDICTS
from erario.plans.load.star import load_star
from erario.tables import (
    ACCOUNTS,
    FISCAL_FACTS,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
    change_history_table,
)
from tests.builders import cell, entry, make_df, page, pull
from tests.support import collect_sorted_rows


def test_deletes_cascade_to_derived_tables_and_unblock_account_deletion(
    spark, store, tmp_path
):
    registry = make_df(
        spark, REGISTRY_RESPONSES, [page(1, [entry(1, "Alfa"), entry(2, "Beta")])]
    )
    responses = [pull(1, 1, [cell("Creche", "1")]), pull(2, 2, [cell("Ensino", "2")])]
    responses.append(pull(3, 2, [cell("Fundeb", "3")], (2022, 6)))
    load_star(
        store, registry, make_df(spark, REPORT_RESPONSES, responses), mode="merge"
    )
    with store.transaction() as transaction:
        transaction.append(
            AUDIT_VERDICTS, make_df(spark, AUDIT_VERDICTS, [(1, 2023), (2, 2023)])
        )

    main(["delete-cities", store.root, "--cities", "1"])
    main(["delete-periods", store.root, "--before", "2023"])
    assert collect_sorted_rows(store.read(AUDIT_VERDICTS), "id_ibge") == [(2,)]
    assert collect_sorted_rows(store.read(PERIODS), "id_tempo") == [(202301,)]
    for table in (FISCAL_FACTS, change_history_table(FISCAL_FACTS)):
        assert collect_sorted_rows(store.read(table), "id_ibge", "id_tempo") == [
            (2, 202301)
        ]

    main(
        [
            "delete-accounts",
            store.root,
            "--accounts",
            "creche",
            "ensino",
            "unknown",
            "--output",
            f"{tmp_path}/out",
        ]
    )
    outcomes = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out"), "cod_conta", "outcome"
    )
    assert outcomes == [("creche", "deleted"), ("ensino", "blocked")]
    assert collect_sorted_rows(store.read(ACCOUNTS), "cod_conta") == [
        ("ensino",),
        ("fundeb",),
    ]
