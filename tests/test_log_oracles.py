"""Landed-log jobs against their SQL statements in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import logs as L

CASES = [
    ("scan_split_files", L.scan_split_files, L.SCAN_SPLIT_FILES_SQL),
    ("log_line_validation_report", L.log_line_validation_report, L.LOG_LINE_VALIDATION_REPORT_SQL),
    ("ingest_sensor_logs", L.ingest_sensor_logs, L.INGEST_SENSOR_LOGS_SQL),
    ("ingest_rul_truth", L.ingest_rul_truth, L.INGEST_RUL_TRUTH_SQL),
    ("prepare_features", L.prepare_features, L.PREPARE_FEATURES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql))
