"""End-to-end tests of typical CLI workflows, using one synthetic city."""

import json
from functools import partial
from unittest.mock import Mock

import pytest

from erario import cli
from erario.cli import main, discover_jobs
from erario.plans.compliance.audit_load import AUDIT_VERDICTS
from erario.plans.dashboard.pages import read_categories
from erario.sources.http import PagedClient
from erario.sources.store import Transaction
from erario.tables import (
    CITIES,
    COMPLEMENTARY_FACTS,
    FISCAL_FACTS,
    REPORT_RESPONSES,
    SCHOOL_CENSUS,
    TARGET_CITIES,
)
from tests.builders import (
    REVENUE,
    cell,
    entry,
    make_fact,
    json_line,
    page,
    pull,
    write_export,
)
from tests.support import collect_sorted_rows


def test_jobs_command_describes_every_job(capsys):
    main(["jobs"])
    job_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert job_names == list(discover_jobs())
    assert {"education_total", "stream_city_totals"} <= set(job_names)
    assert "working_copy" not in job_names


def test_migrate_backfill_load_export_and_publish_end_to_end(spark, store, tmp_path):
    tables = {CITIES: [(1, "Alfa", "SP")], FISCAL_FACTS: [make_fact(40, 1, "5")]}
    export_dir = write_export(
        tmp_path, {**tables, REPORT_RESPONSES: [pull(1, 1, [cell("Creche", "1234.5")])]}
    )

    main(["migrate", export_dir, store.root])
    main(["backfill", export_dir, store.root, "first"])
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato") == [(40,), (41,)]
    main(["load-export", export_dir, store.root])
    assert collect_sorted_rows(store.read(FISCAL_FACTS), "id_fato") == [(42,)]
    main(["publish", store.root, f"{export_dir}/pages"])
    assert collect_sorted_rows(
        spark.read.parquet(f"{export_dir}/pages/headlines"), "total_text"
    ) == [("R$ 1,234.50",)]


def test_audit_loads_landing_files_and_updates_verdicts_after_restatement(
    spark, store, tmp_path
):
    def make_report_line(load_seq, taxes):
        cells = [
            cell("Ensino", "300"),
            cell("Impostos", taxes, REVENUE),
            cell("Saúde", "150", annex="RREO-Anexo 12"),
        ]
        return json_line(pull(load_seq, 1, cells, (2023, 6)))

    def run_audit(filename, **feeds):
        for feed, line in feeds.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / filename).write_text(line)
        main(
            [
                "audit",
                str(tmp_path),
                store.root,
                "--census",
                f"{tmp_path}/censo_escolas.parquet",
            ]
        )
        return collect_sorted_rows(store.read(AUDIT_VERDICTS))

    write_export(tmp_path, {SCHOOL_CENSUS: [(1, 2023, 1, "Municipal", 40)]})
    initial_verdicts = run_audit(
        "1.jsonl",
        entes=json_line(page(1, [entry(1, "Alfa")])),
        rreo=make_report_line(1, "1000"),
    )
    assert initial_verdicts == [
        (1, 2023, 6, 1000, 300, True, 0, 0, None, 150, True, 40)
    ]
    assert run_audit("2.jsonl", rreo=make_report_line(2, "1001")) == [
        (1, 2023, 6, 1001, 300, True, 0, 0, None, 150, False, 40)
    ]
    complementary_facts = collect_sorted_rows(
        store.read(COMPLEMENTARY_FACTS), "id_fato", "anexo_origem"
    )
    assert complementary_facts == [(3, "RREO-Anexo 08"), (4, "RREO-Anexo 12")]


def test_update_command_publishes_pages_only_after_successful_commit(
    spark, store, tmp_path, monkeypatch
):
    registry_body = json.dumps({"items": [entry(1, "Alfa"), entry(2, "Beta")]}).encode()
    report_body = json.dumps({"items": [cell("Creche", "-1234.5")]}).encode()
    client = partial(
        PagedClient,
        get=lambda url, timeout: (
            200,
            registry_body if "/entes?" in url else report_body,
        ),
    )
    monkeypatch.setattr(cli, "PagedClient", client)
    command = [
        "update",
        "https://treasury.invalid",
        store.root,
        f"{tmp_path}/pages",
        "2023-1",
        "--cities",
        "1",
        "1",
    ]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Transaction, "commit", Mock(side_effect=OSError("disk full")))
        main(command)
    assert not (tmp_path / "pages").exists()
    main(command)
    assert collect_sorted_rows(read_categories(spark, f"{tmp_path}/pages")) == [
        ("Alfa", "Creche", -1234.5, "R$ -1,234.50", 1)
    ]
