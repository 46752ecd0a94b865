"""Tests for resumable fetches, using a stub service that logs every request to a file."""

import json
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

import pytest

from erario import cli, files
from erario.plans.ingest.fetch import (
    fetch_annex_resume,
    fetch_resumably,
    fetch_with_retries,
)
from erario.plans.ingest.landing import read_report_cells
from erario.sources import ledger
from erario.sources.http import PagedClient
from erario.sources.ledger import FetchLedger, IncompleteResponsesError
from erario.sources.service import TreasuryService
from erario.tables import REPORT_RESPONSES, TARGET_CITIES
from tests.builders import TOTAL, cell, make_df, pull, write_export
from tests.support import collect_sorted_rows

ANNEX = "RREO-Anexo 08"
CITY_IDS = range(1, 8)


@pytest.fixture
def get(tmp_path):
    """Return a stub HTTP GET function that fails the Spark task for the city named in the ``broken`` file.

    Cities listed in the ``down`` file get status 503, and city 2 gets status 404.
    """
    log_file = tmp_path / "calls"
    broken_file = tmp_path / "broken"
    down_file = tmp_path / "down"
    for path in (log_file, broken_file, down_file):
        path.touch()

    def stub_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if query.get("id_ente") == broken_file.read_text():
            raise MemoryError("machine lost")
        with log_file.open("a") as log:
            log.write(f"{json.dumps(query)}\n")
        if query.get("id_ente") in down_file.read_text().split():
            return 503, b""
        items = [{"anexo": query.get("co_anexo", "all"), "conta": query.get("id_ente")}]
        return (
            (404, b"")
            if query.get("id_ente") == "2"
            else (200, json.dumps({"items": items}).encode())
        )

    return stub_get


@pytest.fixture
def start(spark, tmp_path, get):
    service = TreasuryService(
        PagedClient("https://treasury.invalid", attempts=1, get=get), connections=1
    )
    cities_df = make_df(spark, TARGET_CITIES, [(city,) for city in (*CITY_IDS, 1)])
    periods_df = make_df(spark, "ano int, periodo int", [(2023, 1)])
    kwargs = {
        "annex": ANNEX,
        "source": service.reports,
        "landing": f"{tmp_path}/landing",
        "chunk_size": 3,
    }
    return partial(fetch_resumably, cities_df, periods_df, **kwargs)


def calls(folder: Path) -> Counter:
    """Count logged requests per city ID. Registry requests are counted under 0."""
    return Counter(
        int(json.loads(line).get("id_ente", 0))
        for line in (folder / "calls").read_text().splitlines()
    )


def test_restart_skips_landed_requests_and_rerun_after_completion_is_noop(
    spark, tmp_path, start, monkeypatch
):
    monkeypatch.setattr(ledger, "next_load_seq", lambda: 100)
    (tmp_path / "broken").write_text("5")
    with pytest.raises(Exception, match="machine lost"):
        start()
    assert collect_sorted_rows(
        FetchLedger(spark, f"{tmp_path}/landing", "reports").answered(), "id_ibge"
    ) == [(1,), (2,), (3,)]
    assert collect_sorted_rows(
        read_report_cells(spark, f"{tmp_path}/landing"), "id_ibge", "anexo"
    ) == [(1, ANNEX), (3, ANNEX)]

    (tmp_path / "broken").write_text("")
    responses = collect_sorted_rows(start(), "id_ibge", "status", "load_seq")
    assert [response[:2] for response in responses] == [
        (city, 404 if city == 2 else 200) for city in CITY_IDS
    ]
    assert [response[2] for response in responses] == [
        100,
        101,
        102,
        107,
        108,
        109,
        110,
    ]
    assert calls(tmp_path) == Counter([*CITY_IDS, 4])

    paths_before = set(tmp_path.rglob("*"))
    assert collect_sorted_rows(start(), "id_ibge", "status", "load_seq") == responses
    assert (calls(tmp_path).total(), set(tmp_path.rglob("*"))) == (8, paths_before)


def test_staged_but_uncommitted_chunk_is_ignored(spark, tmp_path, start, monkeypatch):
    def simulate_crash(*_):
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="machine lost"):
        patch.setattr(files, "move", simulate_crash)
        patch.setattr(files.TemporaryFolder, "__exit__", lambda *_: None)
        start()
    assert list(tmp_path.glob("landing/_drafts/*/lines/*.json"))
    assert collect_sorted_rows(start(chunk_size=9), "id_ibge") == list(zip(CITY_IDS))
    assert read_report_cells(spark, f"{tmp_path}/landing").count() == 6


def test_graceful_stop_repeats_no_requests_and_new_annex_or_name_refetches(
    tmp_path, start
):
    assert start(should_stop=lambda: True).count() == 3
    assert start(chunk_size=9).count() == 7
    assert calls(tmp_path) == Counter(CITY_IDS)
    assert collect_sorted_rows(
        start(annex=None, chunk_size=9).filter("id_ibge = 1"), "body.items.anexo"
    ) == [([ANNEX],), (["all"],)]
    assert start(name="again", chunk_size=9).count() == 7
    assert calls(tmp_path) == Counter(3 * list(CITY_IDS))


def test_missing_response_raises_and_lands_no_files(tmp_path, start):
    with pytest.raises(IncompleteResponsesError):
        start(
            source=lambda requests_df: start.keywords["source"](requests_df).filter(
                "status = 200"
            )
        )
    assert not list(tmp_path.glob("landing/**/*.json"))


def test_fetch_command_resumes_by_name_without_refetching_registry(
    spark, tmp_path, get, monkeypatch, capsys
):
    monkeypatch.setattr(cli, "PagedClient", partial(PagedClient, get=get))
    targets_path = (
        f"{write_export(tmp_path, {TARGET_CITIES: [(1,), (3,)]})}/target_cities.parquet"
    )
    command = [
        "fetch",
        "https://treasury.invalid",
        f"{tmp_path}/landing",
        targets_path,
        "2023-1",
        "--annex",
        ANNEX,
    ]
    command += ["--connections", "1", "--chunk-size", "1"]
    (tmp_path / "broken").write_text("3")
    with pytest.raises(Exception, match="machine lost"):
        cli.main(command)
    (tmp_path / "broken").write_text("")
    cli.main(
        [*command, "--name", capsys.readouterr().out.partition("--name")[2].split()[0]]
    )
    assert calls(tmp_path) == Counter([0, 1, 3])
    assert collect_sorted_rows(
        read_report_cells(spark, f"{tmp_path}/landing"), "id_ibge", "anexo"
    ) == [(1, ANNEX), (3, ANNEX)]


def test_only_transient_failures_are_retried_and_attempts_are_counted_across_restarts(
    spark, tmp_path, start
):
    (tmp_path / "down").write_text("3 6")
    start(chunk_size=9, attempts=2, should_stop=lambda: True)
    (tmp_path / "down").write_text("6")
    for _ in range(2):
        start(chunk_size=9, attempts=3)
        assert calls(tmp_path) == Counter([*CITY_IDS, 3, 6, 6])
    outcomes_df = (
        FetchLedger(spark, f"{tmp_path}/landing", "reports")
        .outcomes()
        .filter("id_ibge IN (1, 2, 3, 6)")
    )
    assert collect_sorted_rows(outcomes_df, "id_ibge", "n_attempts", "status") == [
        (1, 1, 200),
        (2, 1, 404),
        (3, 2, 200),
        (6, 3, 503),
    ]
    assert collect_sorted_rows(
        read_report_cells(spark, f"{tmp_path}/landing"), "id_ibge"
    ) == list(zip([1, 3, 4, 5, 7]))
    with pytest.raises(ValueError):
        start(attempts=0)


def test_fetch_commands_report_and_recover_from_outage(
    spark, tmp_path, get, monkeypatch
):
    monkeypatch.setattr(cli, "PagedClient", partial(PagedClient, attempts=1, get=get))
    targets_path = f"{write_export(tmp_path, {TARGET_CITIES: [(1,), (2,), (3,)]})}/target_cities.parquet"

    def fetch_and_get_progress(attempts):
        landing_dir = f"{tmp_path}/landing"
        options = ["--name", "march", "--connections", "1", "--attempts", attempts]
        cli.main(
            [
                "fetch",
                "https://treasury.invalid",
                landing_dir,
                targets_path,
                "2023-1",
                *options,
            ]
        )
        cli.main(
            [
                "fetch-status",
                landing_dir,
                "march",
                "--output",
                f"{tmp_path}/progress-{attempts}",
            ]
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{tmp_path}/progress-{attempts}")
        )

    (tmp_path / "down").write_text("3")
    assert fetch_and_get_progress("1") == [(2023, 1, 3, 1, 1, 1)]
    (tmp_path / "down").write_text("")
    assert fetch_and_get_progress("5") == [(2023, 1, 4, 2, 0, 1)]


def test_retries_replay_recorded_responses_in_order(run):
    statuses_by_city = {
        1: [200, 500],
        2: [429, 500, 200],
        3: [500, 500, 500, 200],
        4: [500],
        5: [503, 404, 200],
    }
    responses = [
        pull(10 * city + attempt, city, [cell("Creche", "1")] * attempt, status=status)
        for city, statuses in statuses_by_city.items()
        for attempt, status in enumerate(statuses, 1)
    ]
    tables = {REPORT_RESPONSES: responses, TARGET_CITIES: list(zip(range(1, 7)))}
    actual = run(
        fetch_with_retries, tables, "id_ibge", "n_attempts", "status", "n_items"
    )
    assert actual == [
        (1, 1, 200, 1),
        (2, 3, 200, 3),
        (3, 3, 500, 0),
        (4, 3, 503, 0),
        (5, 2, 404, 0),
        (6, 1, 404, 0),
    ]


def test_items_from_other_annexes_do_not_affect_code_field_or_totals(run):
    other_annex_cell = partial(cell, annex="RREO-Anexo 02")
    responses = [
        pull(
            1,
            1,
            [
                cell("Ensino", "10", code=TOTAL),
                other_annex_cell("Creche", "4"),
                cell("Creche", "3", annex=None),
                None,
            ],
        ),
        pull(
            2,
            2,
            [
                cell("Ensino", "10", code=TOTAL, code_field="co_conta"),
                other_annex_cell("Creche", "4"),
            ],
        ),
        pull(
            3,
            2,
            [
                cell("Creche", "1.005", code_field="co_conta"),
                cell("Creche", "1e30"),
                cell("Creche", "0"),
            ],
        ),
        pull(4, 3, [cell("Creche", "5")], status=500),
    ]
    tables = {REPORT_RESPONSES: responses, TARGET_CITIES: [(1,), (2,), (3,), (4,)]}
    actual = run(
        fetch_annex_resume, tables, "id_ibge", "status", "n_items", "n_facts", "total"
    )
    assert [(*row[:4], str(row[4])) for row in actual] == [
        (1, 200, 1, 1, "10.00"),
        (2, 200, 3, 2, "1.01"),
        (3, 500, 0, 0, "0.00"),
        (4, 404, 0, 0, "0.00"),
    ]
