"""Check that each report expressible in SQL returns the same rows and schema as its reference query."""

import pytest

from erario.llm import reports, sql
from tests.support import assert_same_table, run_sql

REFERENCE_SQL_BY_REPORT = {
    reports.substring_dedup_report: sql.REPEATED_PASSAGES_SQL,
    reports.contamination_report: sql.BENCHMARK_OVERLAP_SQL,
    reports.warc_round_trip: sql.ARCHIVED_PAGES_SQL,
}


@pytest.mark.parametrize("folder", ["sample_dir", "empty_corpus"])
@pytest.mark.parametrize("report", REFERENCE_SQL_BY_REPORT)
def test_report_matches_reference_sql(spark, request, report, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same_table(
        report(spark, data_dir).toArrow(),
        run_sql(REFERENCE_SQL_BY_REPORT[report], data_dir),
    )
