"""The linear remaining-life model against its closed form in SQL, and the
correlation matrix against a pairwise SQL computation."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import telemetry as T
from wearline.plans import training as TR

CASES = [
    ("fit_linear_rul", TR.fit_linear_rul, TR.FIT_LINEAR_RUL_SQL),
    ("predict_rul", TR.predict_rul, TR.PREDICT_RUL_SQL),
    ("predict_rul_last_cycle", TR.predict_rul_last_cycle, TR.PREDICT_RUL_LAST_CYCLE_SQL),
    ("sweep_linear_rul", TR.sweep_linear_rul, TR.SWEEP_LINEAR_RUL_SQL),
    ("correlation_matrix", T.correlation_matrix, T.CORRELATION_MATRIX_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, sf01, name, job, sql):
    assert_same_rows(job(spark, sf01), duck_for(sf01).sql(sql), rel=1e-6, abs_tol=1e-7)
