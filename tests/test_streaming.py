"""Streaming tests for late data, restarts and replayed batches. All responses and malformed lines are synthetic."""

from datetime import date, datetime

import pytest

from erario.cli import main
from erario.sources.store import Store, Transaction
from erario.streaming.archive import RESPONSE_ARCHIVE, archive_lines
from erario.streaming.batches import read_stream, run_stream_to_store
from erario.streaming.monitors import (
    CITY_TOTALS,
    FETCH_HEALTH,
    track_city_totals,
    track_fetch_health,
)
from erario.tables import (
    ACCOUNTS,
    CITIES,
    FISCAL_FACTS,
    LANDED_LINES,
    QUARANTINE,
    REPORT_RESPONSES,
)
from tests.builders import cell, entry, make_df, json_line, page, pull
from tests.support import get_physical_plan, collect_sorted_rows


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the landing directory and returns a stream over all its files."""

    def append_to_landing(table, rows):
        make_df(spark, table, rows).coalesce(1).write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        return read_stream(spark, f"{tmp_path}/landing", table)

    return append_to_landing


@pytest.mark.parametrize(
    ("job", "table", "count"),
    [
        (track_city_totals, CITY_TOTALS, "n_responses"),
        (track_fetch_health, FETCH_HEALTH, "n_pulls"),
    ],
)
@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_applied_exactly_once_on_failure_before_or_after_commit(
    store, deliver, monkeypatch, job, table, count, committed
):
    original_commit = Transaction.commit

    def failing_commit(transaction):
        if committed:
            original_commit(transaction)
        raise OSError("machine lost")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="machine lost"):
        patch.setattr(Transaction, "commit", failing_commit)
        job(store, deliver(REPORT_RESPONSES, [pull(1, 1, [cell("Creche", "5")])]))
    job(store, deliver(REPORT_RESPONSES, [pull(2, 1, [cell("Creche", "6")])]))
    assert collect_sorted_rows(store.read(table), count) == [(2,)]


def test_fetch_health_groups_by_utc_day_and_alerts_above_ten_percent_failure_rate(
    spark, store, deliver, tmp_path
):
    end_of_day = datetime(2023, 3, 1, 23, 59, 59, 999_999)
    midnight = datetime(2023, 3, 2)
    timestamps = [end_of_day] * 10 + [midnight] * 9
    statuses = {0: 429, 10: 500}
    items = [[cell("Creche", "1")] * (n % 3) for n in range(19)]
    responses = [
        pull(n, 1, items[n], status=statuses.get(n, 200), fetched_at=ts)
        for n, ts in enumerate(timestamps)
    ]
    deliver(REPORT_RESPONSES, responses)
    non_utc_session = spark.newSession()
    non_utc_session.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    track_fetch_health(
        Store(non_utc_session, store.root),
        read_stream(non_utc_session, f"{tmp_path}/landing", REPORT_RESPONSES),
    )
    assert collect_sorted_rows(store.read(FETCH_HEALTH)) == [
        (date(2023, 3, 1), 10, 1, 1, 3, 9, False),
        (date(2023, 3, 2), 9, 1, 0, 3, 8, True),
    ]


def test_micro_batches_use_adaptive_execution_to_handle_skew(store, deliver):
    plans = []

    def capture_plan(transaction, batch_df):
        plans.append(get_physical_plan(batch_df.groupBy("id_ibge").count()))

    run_stream_to_store(
        deliver(REPORT_RESPONSES, [pull(1, 1, [])]), store, "plans", capture_plan
    )
    assert "AdaptiveSparkPlan" in plans[0]


def test_archive_deduplicates_responses_keeping_lowest_line_id(store, deliver):
    def make_line(line_id, load_seq, amount):
        return (
            line_id,
            "rreo",
            "a.jsonl",
            json_line(pull(load_seq, 1, [cell("Creche", amount)])),
        )

    archive_lines(
        store,
        deliver(
            LANDED_LINES,
            [
                make_line(5, 1, "5"),
                make_line(6, 2, "6"),
                (7, "rreo", "a.jsonl", "{cut"),
            ],
        ),
    )
    archive_lines(
        store, deliver(LANDED_LINES, [make_line(1, 1, "1"), make_line(9, 2, "9")])
    )
    assert collect_sorted_rows(
        store.read(RESPONSE_ARCHIVE), "load_seq", "line_id", "body.items.valor"
    ) == [(1, 1, ["1"]), (2, 6, ["6"])]
    assert collect_sorted_rows(store.read(QUARANTINE)) == [
        ("rreo", "a.jsonl", "{cut", "corrupt")
    ]


def test_refresh_command_loads_only_new_files_and_ignores_stale_responses(
    spark, store, tmp_path
):
    def write_feeds_and_refresh(filename, **feeds):
        for feed, responses in feeds.items():
            (tmp_path / feed).mkdir(exist_ok=True)
            (tmp_path / feed / filename).write_text(
                "\n".join([*map(json_line, responses), "<html>"])
            )
        main(["refresh", str(tmp_path), store.root])

    duplicate_response = pull(5, 1, [cell("CRECHE", "5")])
    initial_responses = [duplicate_response, duplicate_response, pull(6, 2, [])]
    write_feeds_and_refresh(
        "1.jsonl",
        entes=[page(5, [entry(1, "Alfa"), entry(2, "Beta")])],
        rreo=initial_responses,
    )
    late_responses = [
        pull(1, 1, [cell("Creche", "1")]),
        pull(2, 2, [cell("Creche", "2")]),
        pull(3, 3, [cell("Creche", "3")]),
    ]
    write_feeds_and_refresh(
        "2.jsonl",
        entes=[page(1, [entry(1, "Antiga Alfa"), entry(3, "Gama")])],
        rreo=late_responses,
    )

    assert collect_sorted_rows(store.read(CITIES), "nome_municipio") == [
        ("Alfa",),
        ("Beta",),
        ("Gama",),
    ]
    assert collect_sorted_rows(store.read(ACCOUNTS), "nome_conta") == [("CRECHE",)]
    assert collect_sorted_rows(
        store.read(FISCAL_FACTS), "id_fato", "id_ibge", "valor"
    ) == [(1, 1, 5), (2, 3, 3)]
    assert store.read(QUARANTINE).count() == 4

    main(["run", "education_total", store.root, "--output", f"{tmp_path}/totals"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/totals")) == [
        ("Alfa", "detail", 5),
        ("Gama", "detail", 3),
    ]
