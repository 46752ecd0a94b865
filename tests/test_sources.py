"""Tests for landed files, spreadsheets, the HTTP client and JDBC, using synthetic malformed lines and a stub service."""

import json
from io import BytesIO
from urllib.error import HTTPError
from urllib.parse import parse_qsl, urlsplit
from urllib.response import addinfourl

import pytest

from erario.plans.ingest.fetch import land_from_service
from erario.plans.ingest.landing import (
    audit_landed_files,
    deduplicate_responses,
    read_entity_files,
    read_registry_entries,
    read_report_cells,
    read_report_files,
)
from erario.plans.load.star import load_landed_files
from erario.sources import http, json_lines
from erario.sources.http import STATUS_UNREACHABLE, PagedClient
from erario.sources.service import RegistryUnavailableError, TreasuryService
from erario.streaming.archive import stream_landed_responses
from erario.tables import (
    ACCOUNTS,
    FISCAL_FACTS,
    LANDED_LINES,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
)
from tests.builders import cell, entry, make_df, json_line, page, pull
from tests.support import collect_sorted_rows

ENVELOPE_TEMPLATE = '{"id_ibge":1,"ano":2024,"periodo":1,"load_seq":%d,"status":200,"body":{"items":[%s]}}'


def _write_landing_files(folder, lines_by_file):
    (folder / "rreo").mkdir()
    for name, lines in lines_by_file.items():
        (folder / "rreo" / name).write_text("\r\n".join(lines), encoding="utf-8")
    return str(folder)


def test_json_parsing_preserves_numeric_literals_and_strings(spark, tmp_path):
    escaped_text = 'x\\"valor\\": 1.50 \\\\' * 5000
    items = [
        '{"valor":12345678901234567.90}',
        '{"v\\u0061lor" : -1E+3}',
        '{"valor":7}',
        f'{{"valor":"{escaped_text}"}}',
        "{}",
    ]
    cells_df = read_report_cells(
        spark,
        _write_landing_files(
            tmp_path, {"a.jsonl": [ENVELOPE_TEMPLATE % (1, ",".join(items))]}
        ),
    )
    expected = [
        "12345678901234567.90",
        "-1E+3",
        "7",
        json.loads(f'"{escaped_text}"'),
        None,
    ]
    assert collect_sorted_rows(cells_df, "item_pos", "valor") == list(
        enumerate(expected)
    )


def test_lines_that_are_not_a_single_valid_json_object_are_flagged_corrupt(spark):
    valid = ENVELOPE_TEMPLATE % (1, '{"valor":1}')
    malformed = [
        valid[:-1],
        valid + "}",
        valid + ",",
        f"{valid},{valid}",
        valid.replace('"', "'"),
        valid.replace(":1}", ":NaN}"),
    ]
    malformed += [valid.replace(":1}", ":01.5}"), f"[{valid}]", valid + "]"]
    lines_df = make_df(
        spark,
        "feed string, raw_line string",
        [("rreo", line) for line in [valid, *malformed]],
    )
    errors = dict(
        collect_sorted_rows(
            json_lines.parse_lines(lines_df, ("valor",)), "raw_line", "problem"
        )
    )
    assert errors == {valid: None} | dict.fromkeys(malformed, "corrupt")


def test_embedded_newline_does_not_split_record(spark, tmp_path):
    multiline = ENVELOPE_TEMPLATE % (1, '\n{"valor":1}\n')
    malformed = ENVELOPE_TEMPLATE % (2, '{"valor":"2\n"}')
    lines_df = make_df(
        spark,
        "feed string, raw_line string",
        [("rreo", multiline), ("rreo", malformed)],
    )
    json_lines.write_feed_lines(lines_df, str(tmp_path), "rreo")
    assert collect_sorted_rows(read_report_cells(spark, str(tmp_path)), "valor") == [
        ("1",)
    ]


def test_non_object_array_element_does_not_drop_other_items(run):
    report = pull(
        1, 1, [cell("Creche", "1"), 7, ["x"], '{"valor": 9}', cell("Ensino", 2.5)]
    )
    body_first_page = {"body": None} | page(
        1, [entry(2, "Beta"), "text", entry(1, "Alfa")]
    )
    tables = {
        LANDED_LINES: [
            (1, "rreo", "a", json_line(report)),
            (2, "entes", "b", json_line(body_first_page)),
        ]
    }
    assert run(read_report_files, tables, "item_pos", "valor") == list(
        enumerate(["1", None, None, None, "2.5"])
    )
    assert run(read_entity_files, tables, "item_pos", "ente") == list(
        enumerate(["Beta", None, "Alfa"])
    )
    assert run(audit_landed_files, tables, "n_empty", "n_usable", "n_items") == [
        (0, 1, 3),
        (0, 1, 5),
    ]
    assert run(stream_landed_responses, tables, "n_items") == [(3,), (5,)]
    assert run(load_landed_files, tables, "item_pos", "nome_municipio", "valor") == [
        (0, "Alfa", 1),
        (4, "Alfa", 2.5),
    ]


def test_deduplication_keeps_first_response_by_file_number_then_line_order(
    spark, tmp_path
):
    def make_line(amount):
        return ENVELOPE_TEMPLATE % (1, f'{{"valor":{amount}}}')

    landing_dir = _write_landing_files(
        tmp_path,
        {
            "part-10.jsonl": [make_line(3)] * 9,
            "part-9.jsonl": ["", make_line(1), make_line(2)],
        },
    )
    parsed_df = json_lines.parse_lines(
        json_lines.read_lines(spark, landing_dir, "rreo"), ("valor",)
    )
    assert collect_sorted_rows(
        deduplicate_responses(parsed_df), "body.items.valor"
    ) == [(["1"],)]


def _make_stub_client(*responses):
    """Return a client that replays ``responses`` in order, and a list that records the URLs it requests."""
    remaining, urls = iter(responses), []

    def stub_get(url, timeout):
        urls.append(url)
        response = next(remaining)
        if isinstance(response, Exception):
            raise response
        return response

    return (
        PagedClient(
            "https://treasury.invalid/",
            page_size=2,
            attempts=3,
            backoff=0,
            get=stub_get,
        ),
        urls,
    )


def test_client_paginates_and_retries_transient_failures():
    first_page = (200, b'{"items":[{"v":1.10},{"v":2}],"hasMore":true}')
    last_page = (200, b'{"items":[{"v":3}]}')
    client, urls = _make_stub_client(
        (429, b""), first_page, TimeoutError(), (200, b"<html>"), last_page
    )
    assert client.read("rreo", {"id_ente": 7}) == (
        200,
        [{"v": "1.10"}, {"v": 2}, {"v": 3}],
        False,
    )
    assert urls == [
        f"https://treasury.invalid/rreo?id_ente=7&offset={n}&limit=2"
        for n in (0, 0, 2, 2, 2)
    ]


@pytest.mark.parametrize(
    ("failures", "status"),
    [
        ([(404, b"")], 404),
        ([(503, b"")] * 3, 503),
        ([OSError()] * 3, STATUS_UNREACHABLE),
    ],
)
def test_client_never_returns_partial_report(failures, status):
    client, _ = _make_stub_client((200, b'{"items":[{},{}],"hasMore":true}'), *failures)
    assert client.read("rreo", {}) == (status, None, False)


@pytest.mark.parametrize(
    "garbled", [b'{"error":"busy"}', b'{"items":[],"hasMore":true}', b'{"items":[]}']
)
def test_empty_page_during_pagination_is_retried_and_does_not_truncate_report(garbled):
    first_page = (200, b'{"items":[{},{}],"hasMore":true}')
    assert _make_stub_client(first_page, *[(200, garbled)] * 3)[0].read("rreo", {}) == (
        502,
        None,
        False,
    )
    assert _make_stub_client(first_page, (200, garbled), (200, b'{"items":[{}]}'))[
        0
    ].read("rreo", {}) == (200, [{}] * 3, False)


def test_empty_report_requires_explicit_empty_items_list():
    assert _make_stub_client((200, b'{"items":[]}'))[0].read("rreo", {}) == (
        200,
        [],
        False,
    )
    assert (
        _make_stub_client(*[(200, b'{"error":"busy"}')] * 3)[0].read("rreo", {}).status
        == 502
    )
    assert (
        _make_stub_client((200, b'{"items":[{},7]}'))[0].read("rreo", {}).body()
        == '{"items": [{}, null]}'
    )


def _make_twenty_page_registry(failing_pages):
    def stub_get(url, timeout):
        page_number = int(dict(parse_qsl(urlsplit(url).query))["offset"])
        body = {
            "items": [{"cod_ibge": page_number}] * (page_number < 20),
            "hasMore": page_number < 19,
        }
        return (
            (503, b"")
            if page_number in failing_pages
            else (200, json.dumps(body).encode())
        )

    return TreasuryService(
        PagedClient("https://treasury.invalid", page_size=1, backoff=0, get=stub_get),
        connections=2,
    )


def test_failed_registry_pages_do_not_affect_other_pages(spark):
    failing_pages = {2, 3, 4, 5, 6, 15}
    pages = collect_sorted_rows(
        _make_twenty_page_registry(failing_pages).registry(spark, 100),
        "load_seq",
        "status",
    )
    assert pages == [
        (100 + page_number, 503 if page_number in failing_pages else 200)
        for page_number in range(20)
    ]


def test_registry_fetch_raises_when_last_page_cannot_be_found(spark):
    with pytest.raises(RegistryUnavailableError):
        _make_twenty_page_registry(range(10, 1000)).registry(spark, 0)


def test_http_get_returns_status_code_for_http_errors(monkeypatch):
    def stub_urlopen(url, timeout):
        if url.endswith("busy"):
            raise HTTPError(url, 429, "Too Many Requests", None, None)
        return addinfourl(BytesIO(b"{}"), {}, url, 200)

    monkeypatch.setattr(http, "urlopen", stub_urlopen)
    assert http.http_get("https://treasury.invalid/free", 1) == (200, b"{}")
    assert http.http_get("https://treasury.invalid/busy", 1) == (429, b"")


def test_land_from_service_writes_registry_and_all_report_responses(spark, tmp_path):
    def stub_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if query.get("id_ente") == "2":
            raise ConnectionError
        if "/entes?" in url:
            items = [{"cod_ibge": n} for n in range(11)]
        else:
            echoed_params = (
                "id_ente",
                "an_exercicio",
                "nr_periodo",
                "co_tipo_demonstrativo",
            )
            items = [{"conta": query[name]} for name in echoed_params]
        end = int(query["offset"]) + min(2, int(query["limit"]))
        return (
            200,
            json.dumps(
                {
                    "items": items[int(query["offset"]) : end],
                    "hasMore": end < len(items),
                }
            ).encode(),
        )

    service = TreasuryService(
        PagedClient("https://treasury.invalid", page_size=3, backoff=0, get=stub_get),
        connections=2,
    )
    requests_df = make_df(
        spark, "id_ibge long, ano int, periodo int", [(1, 2023, 4), (2, 2023, 4)]
    )
    responses_df = land_from_service(service, requests_df, str(tmp_path)).filter(
        "feed = 'rreo'"
    )
    assert collect_sorted_rows(responses_df, "id_ibge", "status", "n_items") == [
        (1, 200, 4),
        (2, STATUS_UNREACHABLE, 0),
    ]
    cells = collect_sorted_rows(
        read_report_cells(spark, str(tmp_path)), "item_pos", "conta"
    )
    assert cells == list(enumerate(["1", "2023", "4", "RREO"]))
    entries = collect_sorted_rows(
        read_registry_entries(spark, str(tmp_path)), "load_seq", "item_pos", "cod_ibge"
    )
    assert [city for *_, city in entries] == [str(n) for n in range(11)]
