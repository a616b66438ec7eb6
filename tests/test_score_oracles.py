"""Evaluation of stored model outputs against their SQL statements in DuckDB."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import scores as S

CASES = [
    ("regression_metrics", S.regression_metrics, S.REGRESSION_METRICS_SQL),
    ("regression_metrics_per_unit", S.regression_metrics_per_unit, S.REGRESSION_METRICS_PER_UNIT_SQL),
    ("regression_metrics_running_mean", S.regression_metrics_running_mean, S.REGRESSION_METRICS_RUNNING_MEAN_SQL),
    ("regression_metrics_median", S.regression_metrics_median, S.REGRESSION_METRICS_MEDIAN_SQL),
    ("last_cycle_rul_error", S.last_cycle_rul_error, S.LAST_CYCLE_RUL_ERROR_SQL),
    ("roc_auc", S.roc_auc, S.ROC_AUC_SQL),
    ("confusion_matrix", S.confusion_matrix, S.CONFUSION_MATRIX_SQL),
    ("classification_metrics", S.classification_metrics, S.CLASSIFICATION_METRICS_SQL),
    ("classification_report_per_unit", S.classification_report_per_unit, S.CLASSIFICATION_REPORT_PER_UNIT_SQL),
    ("classification_fleet_summary", S.classification_fleet_summary, S.CLASSIFICATION_FLEET_SUMMARY_SQL),
    ("model_quality_by_fleet", S.model_quality_by_fleet, S.MODEL_QUALITY_BY_FLEET_SQL),
    ("rul_error_by_horizon", S.rul_error_by_horizon, S.RUL_ERROR_BY_HORIZON_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql))


def test_binned_auc_close_to_exact(spark, sf01):
    exact = {r["model_name"]: r for r in S.roc_auc(spark, sf01).collect()}
    binned = S.roc_auc_binned(spark, sf01).collect()
    assert {r["model_name"] for r in binned} == set(exact)
    for r in binned:
        e = exact[r["model_name"]]
        assert (r["n_pos"], r["n_neg"]) == (e["n_pos"], e["n_neg"])
        assert abs(r["auc"] - e["auc"]) <= 0.01 * e["auc"]
