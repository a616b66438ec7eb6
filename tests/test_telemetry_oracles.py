"""Telemetry jobs against their SQL statements, run in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import telemetry as T

CASES = [
    ("label_readings", T.label_readings, T.LABELLED_READINGS_SQL),
    ("unit_total_life", T.unit_total_life, T.UNIT_TOTAL_LIFE_SQL),
    ("prepare_features_telemetry", T.prepare_features_telemetry, T.FEATURE_ROWS_SQL),
    ("alarm_onset_per_unit", T.alarm_onset_per_unit, T.ALARM_ONSET_SQL),
    ("table_shape", T.table_shape, T.TABLE_SHAPE_SQL),
    ("describe_columns", T.describe_columns, T.DESCRIBE_COLUMNS_SQL),
    ("missing_counts", T.missing_counts, T.MISSING_COUNTS_SQL),
    ("rows_per_unit", T.rows_per_unit, T.ROWS_PER_UNIT_SQL),
    ("last_cycle_per_unit", T.last_cycle_per_unit, T.LAST_CYCLE_PER_UNIT_SQL),
    ("distinct_units", T.distinct_units, T.DISTINCT_UNITS_SQL),
    ("class_balance", T.class_balance, T.CLASS_BALANCE_SQL),
    ("cycle_histogram", T.cycle_histogram, T.CYCLE_HISTOGRAM_SQL),
    ("life_histogram", T.life_histogram, T.LIFE_HISTOGRAM_SQL),
    ("low_variance_report", T.low_variance_report, T.LOW_VARIANCE_REPORT_SQL),
    ("low_variance_by_fleet", T.low_variance_by_fleet, T.LOW_VARIANCE_BY_FLEET_SQL),
    ("target_correlations", T.target_correlations, T.TARGET_CORRELATIONS_SQL),
    ("top_correlated_features", T.top_correlated_features, T.TOP_CORRELATED_FEATURES_SQL),
    ("filter_unit", T.filter_unit, T.filter_unit_sql()),
    ("unit_sensor_series", T.unit_sensor_series, T.unit_sensor_series_sql()),
    ("first_units", T.first_units, T.first_units_sql()),
    ("filter_unit_cohort", T.filter_unit_cohort, T.FILTER_UNIT_COHORT_SQL),
    ("sort_unit_cycle", T.sort_unit_cycle, T.SORT_UNIT_CYCLE_SQL),
    ("head_rows", T.head_rows, T.head_rows_sql()),
    ("sql_over_view", T.sql_over_view, T.SQL_OVER_VIEW_SQL),
    ("fleet_life_summary", T.fleet_life_summary, T.FLEET_LIFE_SUMMARY_SQL),
    ("readings_quality_report", T.readings_quality_report, T.READINGS_QUALITY_REPORT_SQL),
    ("late_arrival_profile", T.late_arrival_profile, T.LATE_ARRIVAL_PROFILE_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql))
