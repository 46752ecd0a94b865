"""Tests for loading the school census from CSV files. Schools and malformed records are synthetic."""

import gzip

import pytest

from erario.cli import main
from erario.plans.compliance.audit_load import AUDIT_VERDICTS
from erario.tables import SCHOOL_CENSUS
from tests.builders import cell, entry, json_line, page, pull
from tests.support import collect_sorted_rows

HEADER = ";".join(SCHOOL_CENSUS.columns)


@pytest.fixture
def downloads(tmp_path):
    (tmp_path / "downloads").mkdir()
    return tmp_path / "downloads"


def test_audit_reads_census_from_csv_files(spark, store, tmp_path, downloads):
    for feed, response in (
        ("entes", page(1, [entry(1, "Alfa")])),
        ("rreo", pull(1, 1, [cell("Ensino", "300")])),
    ):
        (tmp_path / feed).mkdir()
        (tmp_path / feed / "1.jsonl").write_text(json_line(response))
    (downloads / "2023.csv").write_text(f"{HEADER}\n1;2023;1;Municipal;40;;;;")
    main(["audit", str(tmp_path), store.root, "--census", str(downloads)])
    assert collect_sorted_rows(
        store.read(AUDIT_VERDICTS), "education_spent", "enrolment"
    ) == [(300, 40)]
