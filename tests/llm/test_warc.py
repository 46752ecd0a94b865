"""Tests for WARC reads and writes, using synthetic pages and deliberately corrupted archives."""

import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from erario.llm.reports import warc_round_trip
from erario.llm.warc import parse_page_id, read_warc, write_warc
from erario.llm.warc_records import ArchiveReader, compress_record
from tests.builders import make_df
from tests.llm.corpora import (
    sort_rows,
    make_random_words,
    sha256,
    text_of,
    write_corpus,
)
from tests.support import collect_sorted_rows

PAGES_SCHEMA = "page_id long, url string, html string"


def _make_warc_record(record_id, block):
    return compress_record(
        {"WARC-Type": "resource", "WARC-Record-ID": f"<urn:test:{record_id}>"}, block
    )


def _read_in_ranges(content, size):
    ranges = (
        ArchiveReader(pa.BufferReader(content)).records(start, start + size)
        for start in range(0, len(content), size)
    )
    return [
        (record.start, record.stop, bool(record.headers))
        for records in ranges
        for record in records
    ]


def _expected_extents(members, damaged=()):
    stops = [sum(map(len, members[: n + 1])) for n in range(len(members))]
    return [
        (stop - len(member), stop, n not in damaged)
        for n, (member, stop) in enumerate(zip(members, stops))
    ]


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    large = "é" * 50
    small = "x" * 99
    warc_like = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"
    rows = [
        (7, large),
        (3, large),
        (3, large),
        (None, large),
        (1, small),
        (2, small),
        (4, None),
        (5, ""),
        (-6, warc_like),
    ]
    rows.append((8, text_of(make_random_words(200_000, "long page"))))
    urls = {7: "https://example.org/a b\r\nX: é", 1: "https://example.org/?q=%20"}
    pages = make_df(
        spark, PAGES_SCHEMA, [(n, urls.get(n), html) for n, html in rows]
    ).repartition(3)
    output_dir = str(tmp_path / "with space")
    conflicting_columns_df = pages.withColumns(
        dict.fromkeys(["payload", "digest", "refers_to", "first_id"], F.lit(0))
    )
    assert write_warc(
        conflicting_columns_df, output_dir, date=datetime(2024, 5, 1, tzinfo=UTC)
    ) == len(rows)

    records = read_warc(spark, output_dir, split_bytes=200_000).withColumn(
        "page_id", parse_page_id("record_id")
    )
    payloads = [(n, (html or "").encode()) for n, html in rows]
    expected = [
        (n, len(data), f"sha256:{sha256(data)}", None if n == 7 else data)
        for n, data in payloads
    ]
    assert collect_sorted_rows(
        records, "page_id", "payload_bytes", "payload_digest", "payload"
    ) == sort_rows(expected)
    revisits = records.filter("record_type != 'response' OR refers_to IS NOT NULL")
    assert collect_sorted_rows(
        revisits.select("page_id", "record_type", parse_page_id("refers_to"))
    ) == [(7, "revisit", 3)]
    assert collect_sorted_rows(
        records.filter("page_id IN (1, 2, 7)"), "url", "date"
    ) == [
        (url, "2024-05-01T00:00:00Z")
        for url in (
            "about:blank",
            urls[1],
            "https://example.org/a%20b%0D%0AX:%20%C3%A9",
        )
    ]
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in tmp_path.glob("*/*")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages, output_dir)


@pytest.mark.parametrize("size", [1, 7, 100, 10_000])
def test_every_record_belongs_to_exactly_one_range(size):
    members = [
        _make_warc_record(n, random.Random(n).randbytes(n * 9)) for n in range(8)
    ]
    assert _read_in_ranges(b"".join(members), size) == _expected_extents(members)


@pytest.mark.parametrize("size", [999, 40_000])
def test_magic_bytes_and_nested_archives_in_payload_are_not_parsed_as_records(size):
    nested_archive = b"".join(
        _make_warc_record(n, random.Random(n).randbytes(3000)) for n in range(50)
    )
    outer_member = gzip.compress(
        gzip.decompress(
            _make_warc_record(
                "outer", b"\x1f\x8b\x08" + gzip.compress(b"text") + nested_archive
            )
        ),
        0,
    )
    assert nested_archive[:10_000] in outer_member
    members = [
        _make_warc_record(1, b"first"),
        outer_member,
        _make_warc_record(2, b"last"),
    ]
    assert _read_in_ranges(b"".join(members), size) == _expected_extents(members)


@pytest.mark.parametrize("size", [13, 10_000])
def test_corruption_is_reported_once_without_losing_valid_records(size):
    valid = [_make_warc_record(n, b"payload") for n in range(6)]
    members = [
        b"junk",
        valid[0],
        valid[1],
        valid[2][:-5] + b"12345",
        valid[3],
        valid[4],
        valid[5][:30],
    ]
    assert _read_in_ranges(b"".join(members), size) == _expected_extents(
        members, damaged={0, 3, 6}
    )


def test_read_warc_returns_third_party_and_corrupt_records(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(_make_warc_record(1, b"plain") + b"cut")
    (tmp_path / "empty.warc.gz").write_bytes(b"")
    actual = collect_sorted_rows(
        read_warc(spark, str(tmp_path), split_bytes=16), "record_type", "payload"
    )
    assert actual == [("damaged", None), ("resource", b"plain")]


def test_sample_round_trip_matches_reference(spark, sample_dir, tmp_path):
    pages = [
        tuple(page.values())
        for page in pq.read_table(f"{sample_dir}/pages.parquet").to_pylist()
    ]
    pages += [
        (-n, None, html) for n, html in enumerate(2 * [None, "", "x" * 99, "é" * 50], 1)
    ]
    first_id_by_payload, expected = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        first_id = (
            first_id_by_payload.setdefault(payload, page_id)
            if len(payload) >= 100
            else page_id
        )
        record = ("response", None) if first_id == page_id else ("revisit", first_id)
        expected.append((page_id, len(payload), sha256(payload), *record))
    assert (
        collect_sorted_rows(warc_round_trip(spark, write_corpus(tmp_path, pages=pages)))
        == expected
    )
