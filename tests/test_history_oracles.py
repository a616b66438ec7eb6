"""Jobs on regimes, alarms, landed files and united histories against their SQL statements."""

import pytest

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import as_scored, fleet_care, landed_models, logs, regimes, scores, telemetry

CASES = [
    ("regime_deviation", regimes.regime_deviation, regimes.REGIME_DEVIATION_SQL),
    ("alarm_lead_time", scores.alarm_lead_time, scores.ALARM_LEAD_TIME_SQL),
    ("roc_curve", scores.roc_curve, scores.ROC_CURVE_SQL),
    ("drop_low_variance", telemetry.drop_low_variance, telemetry.DROP_LOW_VARIANCE_SQL),
    ("train_rul_per_subset", landed_models.train_rul_per_subset, landed_models.TRAIN_RUL_PER_SUBSET_SQL),
    ("features_as_scored", as_scored.features_as_scored, as_scored.FEATURES_AS_SCORED_SQL),
    ("maintenance_schedule", fleet_care.maintenance_schedule, fleet_care.MAINTENANCE_SCHEDULE_SQL),
    ("sensor_drift", fleet_care.sensor_drift, fleet_care.SENSOR_DRIFT_SQL),
    ("unify_histories", landed_models.unify_histories, landed_models.UNIFY_HISTORIES_SQL),
]


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_statement(spark, request, folder_name, name, job, sql):
    folder = request.getfixturevalue(folder_name)
    assert_same_rows(job(spark, folder), duck_for(folder).sql(sql))


@pytest.mark.parametrize("separator", [" ", "|", ".", "ab", "\\E"])
def test_lines_split_on_a_literal_separator(spark, odd, separator):
    rows = logs.scan_delimited_text(spark, odd, separator).join(spark.read.parquet(f"{odd}/log_lines.parquet"), ["file_name", "line_no"]).collect()
    assert rows and all(r.fields == r.line.split(separator) for r in rows)


def test_means_as_known_at_a_moment(spark):
    """Missing cycles make earlier ones count, however far back; later corrections don't."""
    import datetime as dt

    def day(n):
        return dt.datetime(2026, 1, 1) + dt.timedelta(days=n)

    late = [(100 + c, 1, c, day(50), 1000.0) for c in range(5, 300)]
    rows = [(c, 1, c, day(0), float(c)) for c in range(1, 5)] + late + [(900, 1, 300, day(1), 7.0), (901, 1, 300, day(60), 9.0)]
    deliveries = spark.createDataFrame(rows, "reading_id long, unit_id long, cycle_time int, received_at timestamp, x double")
    asked = [(1, 1, 300, day(2)), (2, 1, 300, day(0)), (3, 1, 300, day(70)), (4, 1, 2, day(0)), (5, 2, 1, day(0))]
    moments = spark.createDataFrame(asked, "key long, unit_id long, cycle_time int, at timestamp")
    got = {r[0]: r[1] for r in as_scored.means_known_at(deliveries, moments, ["x"]).collect()}
    assert got == {1: (2 + 3 + 4 + 7) / 4, 3: (3 * 1000 + 9) / 4, 4: 1.5}


def test_landed_engines_scored_with_the_kept_model(spark, sf01, tmp_path):
    """The estimate is the kept model's, and other engines' lines do not change it."""
    from wearline.operators.models import load_model
    from wearline.plans.training import fit_linear_rul

    terms = [r["coefficient"] for r in fit_linear_rul(spark, sf01, str(tmp_path)).collect()]
    got = landed_models.score_landed_logs(spark, sf01, str(tmp_path)).collect()
    features = duck_for(sf01).sql(f"""
        SELECT subset, engine, cycle_time, max(norm) FILTER (WHERE channel = 'sensor12'), max(norm) FILTER (WHERE channel = 'sensor7'), any_value(rul)
        FROM ({logs.PREPARE_FEATURES_SQL}) WHERE split = 'test' GROUP BY subset, engine, cycle_time
        QUALIFY row_number() OVER (PARTITION BY subset, engine ORDER BY cycle_time DESC) = 1""").fetchall()
    assert len(got) == len(features) > 0
    found = {(r["subset"], r["engine"]): r for r in got}
    for subset, engine, cycle, x1, x2, rul in features:
        r = found[subset, engine]
        assert (r["last_cycle"], r["truth_rul"]) == (cycle, rul)
        want = None if x1 is None or x2 is None else pytest.approx(terms[0] + terms[1] * x1 + terms[2] * x2)
        assert r["predicted_rul"] == want
    lines = spark.read.parquet(f"{sf01}/log_lines.parquet")
    one = lines.where(lines.file_name == f"test_{features[0][0]}.txt").where(lines.line.rlike(f"^{features[0][1]} "))
    alone = landed_models.engine_estimates(one, load_model(spark, str(tmp_path))).collect()
    assert [r["predicted_rul"] for r in alone] == [found[features[0][:2]]["predicted_rul"]]
