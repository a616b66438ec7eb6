"""Operators on small hand-built tables, with hand-computed or brute-force answers."""

import datetime as dt
import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from wearline.operators import metrics as M
from wearline.operators.curation import MANY_COPIES, clustered_by_chunk, collapse_copies, current_readings, current_truth
from wearline.operators.features import minmax_per_unit, rolling_means, smooth_and_scale
from wearline.operators.labels import alarm_zone, label_readings
from wearline.operators.ordering import exact_median, ordered_positions
from wearline.operators.profile import equal_width_histogram, missing_counts
from wearline.operators.selection import channels_to_keep, correlation_matrix, target_correlations
from wearline.plans.as_scored import means_known_at
from wearline.sources.log_files import classify_lines, sensor_rows


def _readings(spark, rows):
    """rows: (reading_id, unit_id, cycle_time, received second, x)"""
    schema = "reading_id long, unit_id long, cycle_time int, recorded_at timestamp, received_at timestamp, x double"
    data = [
        (r, u, c, dt.datetime(2025, 1, 1) + dt.timedelta(seconds=c or 0), dt.datetime(2025, 1, 2) + dt.timedelta(seconds=s), x)
        for r, u, c, s, x in rows
    ]
    return spark.createDataFrame(data, schema)


def test_rul_counts_down_to_failure_with_numeric_order(spark):
    rows = [(i, 1, i, i, float(i)) for i in range(1, 121)]
    cur = current_readings(_readings(spark, rows))
    units = spark.createDataFrame([(1, "AX12", "train")], "unit_id long, fleet string, split string")
    truth = spark.createDataFrame([], "unit_id long, rul int, reported_at timestamp, n_reports long")
    lab = label_readings(cur, units, truth).orderBy("cycle_time").collect()
    assert [r["rul"] for r in lab] == list(range(119, -1, -1))
    alarm = [r["cycle_time"] for r in lab if r["classification"] == 1]
    assert len(alarm) == 31 and alarm[0] == 90


def test_censored_labels_and_missing_truth(spark):
    rows = [(1, 1, 1, 1, 0.0), (2, 1, 2, 2, 0.0), (3, 1, 3, 3, 0.0), (4, 2, 1, 1, 0.0)]
    cur = current_readings(_readings(spark, rows))
    units = spark.createDataFrame([(1, "A", "test"), (2, "A", "test")], "unit_id long, fleet string, split string")
    truth = spark.createDataFrame([(1, 29, dt.datetime(2025, 3, 1), 1)], "unit_id long, rul int, reported_at timestamp, n_reports long")
    lab = {(r["unit_id"], r["cycle_time"]): r for r in label_readings(cur, units, truth).collect()}
    assert [lab[(1, c)]["rul"] for c in (1, 2, 3)] == [31, 30, 29]
    assert lab[(2, 1)]["rul"] is None and lab[(2, 1)]["classification"] == 0


def test_alarm_bound_is_inclusive_and_null_is_warning(spark):
    df = spark.createDataFrame([(31,), (30,), (29,), (None,)], "rul int")
    assert [r[0] for r in df.select(alarm_zone("rul")).collect()] == [0, 1, 1, 0]


def test_latest_delivery_wins_and_copies_count_once(spark):
    rows = [(1, 1, 5, 10, 0.0), (1, 1, 5, 10, 0.0), (2, 1, 5, 20, 7.0), (3, 1, 6, 5, 1.0), (4, 1, None, 1, 9.0)]
    cur = {r["cycle_time"]: r for r in current_readings(_readings(spark, rows), with_deliveries=True).collect()}
    assert set(cur) == {5, 6}
    assert cur[5]["x"] == 7.0 and cur[5]["n_deliveries"] == 2 and cur[6]["n_deliveries"] == 1


def test_latest_truth_report_wins(spark):
    t = spark.createDataFrame(
        [(1, 10, dt.datetime(2025, 1, 1)), (1, 12, dt.datetime(2025, 2, 1)), (1, 12, dt.datetime(2025, 2, 1)),
         (1, None, dt.datetime(2025, 3, 1)), (2, None, dt.datetime(2025, 1, 1))],
        "unit_id long, rul int, reported_at timestamp",
    )
    got = {r["unit_id"]: (r["rul"], r["n_reports"]) for r in current_truth(t).collect()}
    assert got == {1: (12, 2)}


def _rolling_frame(spark, values, unit=1, chunk_cycles=65536, cycles=None):
    cycles = cycles or list(range(1, len(values) + 1))
    rows = [(unit, c, v) for c, v in zip(cycles, values)]
    df = spark.createDataFrame(rows, "unit_id long, cycle_time int, x double")
    return clustered_by_chunk(df, chunk_cycles)


def test_rolling_mean_of_four_readings(spark):
    out = rolling_means(_rolling_frame(spark, [2.0, 4.0, 6.0, 8.0, 10.0]), ["x"]).orderBy("cycle_time").collect()
    assert [r["x_rollingmean_4"] for r in out] == [2.0, 3.0, 4.0, 5.0, 7.0]


def test_width_one_mean_is_identity(spark):
    out = rolling_means(_rolling_frame(spark, [2.0, None, 6.0]), ["x"], width=1).orderBy("cycle_time").collect()
    assert [r["x_rollingmean_1"] for r in out] == [2.0, None, 6.0]


def test_minmax_scaling_and_constant_unit(spark):
    a = _rolling_frame(spark, [2.0, 3.0, 4.0, 5.0, 7.0]).unionByName(_rolling_frame(spark, [1.0, 1.0], unit=2))
    out = minmax_per_unit(a, ["x"]).orderBy("unit_id", "cycle_time").collect()
    assert [r["x_norm"] for r in out[:5]] == pytest.approx([0.0, 0.2, 0.4, 0.6, 1.0])
    assert [r["x_norm"] for r in out[5:]] == [None, None]


@pytest.mark.parametrize("chunk_cycles", [3, 7, 65536])
def test_chunked_rolling_mean_matches_brute_force(spark, chunk_cycles):
    """Long histories split into chunks give the same means as one pass per unit,
    with gaps in the cycles, missing values and NaN."""
    rnd = random.Random(7)
    rows = []
    for unit in (1, 2, 3):
        cycle = 0
        for _ in range(rnd.randint(1, 60)):
            cycle += rnd.choice([1, 1, 1, 2, 9])
            v = rnd.choice([None, float("nan")] + [float(rnd.randint(0, 50))] * 8)
            rows.append((unit, cycle, v))
    df = clustered_by_chunk(spark.createDataFrame(rows, "unit_id long, cycle_time int, x double"), chunk_cycles)
    got = {(r["unit_id"], r["cycle_time"]): r["x_rollingmean_4"] for r in rolling_means(df, ["x"]).collect()}
    pdf = pd.DataFrame(rows, columns=["unit_id", "cycle_time", "x"]).sort_values(["unit_id", "cycle_time"])
    for (unit, cycle), expected in (
        pdf.groupby("unit_id", group_keys=False)
        .apply(lambda g: g.assign(m=g["x"].rolling(4, min_periods=1).mean()))
        .set_index(["unit_id", "cycle_time"])["m"]
        .items()
    ):
        value = got[(unit, cycle)]
        if math.isnan(expected):
            assert value is None
        else:
            assert value == pytest.approx(expected)


def test_missing_counts_null_and_nan(spark):
    df = spark.createDataFrame([(1.0,), (None,), (float("nan"),)], "x double")
    assert missing_counts(df).collect()[0]["n_missing"] == 2


def test_histogram_bins_and_last_bin_holds_max(spark):
    df = spark.createDataFrame([(float(v),) for v in range(5)], "x double")
    got = [r["n"] for r in equal_width_histogram(df, "x", 2).orderBy("bin").collect()]
    assert got == [2, 3]
    flat = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = equal_width_histogram(flat, "x", 20).orderBy("bin").collect()
    assert rows[0]["lower"] == 2.5 and rows[-1]["upper"] == pytest.approx(3.5) and sum(r["n"] for r in rows) == 2


def test_sample_variance_threshold_and_pruning_across_splits(spark):
    df = spark.createDataFrame(
        [("train", 1.0, 5.0, 1.0), ("train", 2.0, 5.0, 2.0), ("train", 3.0, 5.0, 3.0),
         ("test", 1.0, 1.0, 4.0), ("test", 2.0, 2.0, 4.0), ("test", 3.0, 9.0, 4.0)],
        "split string, v double, a double, b double",
    )
    kept, report = channels_to_keep(df, ["v", "a", "b"], threshold=1.0)
    assert kept == [] and {r["channel"] for r in report.collect()} == {"v", "a", "b"}
    kept, _ = channels_to_keep(df, ["v", "a", "b"], threshold=0.9)
    assert kept == ["v"]


def test_target_correlations_read_their_rows_once(spark, tmp_path):
    """Ranking them, also twice, starts from the finished numbers."""
    rows = [("train", i, float(i % 7), None if i % 3 else float(-i), 5.0) for i in range(40)]
    spark.createDataFrame(rows, "split string, rul int, a double, b double, flat double").write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows"))
    got = target_correlations(df, "rul", ["a", "b", "flat"])
    assert got.inputFiles() == []
    matrix = {r["var_b"]: r["corr"] for r in correlation_matrix(df, ["rul", "a", "b", "flat"]).where("var_a = 'rul'").collect()}
    assert {r["variable"]: r["corr"] for r in got.collect()} == pytest.approx({v: matrix[v] for v in ("a", "b", "flat")})
    assert matrix["b"] == pytest.approx(-1.0) and matrix["flat"] is None


def test_equal_correlations_keep_both_names(spark):
    df = spark.createDataFrame([("s", float(i), float(i), float(i)) for i in range(5)], "split string, rul double, b double, a double")
    got = target_correlations(df, "rul", ["b", "a"]).orderBy("rank").collect()
    assert [(r["variable"], r["rank"]) for r in got] == [("a", 1), ("b", 2)]


def test_correlation_matrix_pairwise_and_constant(spark):
    df = spark.createDataFrame(
        [("s", 1.0, 2.0, 7.0), ("s", 2.0, None, 7.0), ("s", 3.0, 6.5, 7.0), ("s", 4.0, 8.0, 7.0)],
        "split string, a double, b double, c double",
    )
    got = {(r["var_a"], r["var_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c"]).collect()}
    pdf = pd.DataFrame({"a": [1.0, 3.0, 4.0], "b": [2.0, 6.5, 8.0]})
    assert got[("a", "b")] == pytest.approx(pdf["a"].corr(pdf["b"]))
    assert got[("a", "a")] == pytest.approx(1.0)
    assert got[("a", "c")] is None and got[("c", "c")] is None


def test_regression_metrics_hand_case(spark):
    df = spark.createDataFrame([(1, 3.0, 2.0), (1, 2.0, 2.0), (1, 1.0, 2.0), (1, 0.0, 0.0)], "g int, y double, p double")
    r = M.regression_metrics(df, ["g"]).collect()[0]
    assert (r["mse"], r["mae"]) == (0.5, 0.5)
    assert r["rmse"] == pytest.approx(0.707107, abs=1e-6) and r["r2"] == pytest.approx(0.6)


def test_running_mean_and_median(spark):
    df = spark.createDataFrame([("m", i, float(v)) for i, v in enumerate([1, 2, 6, 11], start=1)], "model string, unit long, v double")
    got = [r["mean_v"] for r in M.running_means(df, ["model"], "unit", ["v"]).orderBy("position").collect()]
    assert got == [1.0, 1.5, 3.0, 5.0]
    assert exact_median(df, "v", ["model"]).collect()[0]["median"] == 4.0


def test_exact_auc_with_ties(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.5), ("m", 1, 0.5), ("m", 1, 0.9)], "model string, label int, score double")
    assert M.exact_auc(df, ["model"]).collect()[0]["auc"] == pytest.approx(0.875)


def _counts(spark, cells):
    rows = []
    for (t, p), n in cells.items():
        rows += [("u", t, p)] * n
    return M.confusion_counts(spark.createDataFrame(rows, "g string, label int, pred int"), ["g"])


def test_macro_metrics_hand_cases(spark):
    r = M.classification_metrics(_counts(spark, {(0, 0): 5, (0, 1): 1, (1, 0): 2, (1, 1): 2}), ["g"]).collect()[0]
    assert r["accuracy"] == pytest.approx(0.7)
    assert r["precision_macro"] == pytest.approx(0.690476, abs=1e-6)
    assert r["recall_macro"] == pytest.approx(0.666667, abs=1e-6)
    assert r["f1_macro"] == pytest.approx(0.678363, abs=1e-6)
    z = M.classification_metrics(_counts(spark, {(0, 1): 2, (1, 0): 2}), ["g"]).collect()[0]
    assert (z["accuracy"], z["precision_macro"], z["recall_macro"], z["f1_macro"]) == (0.0, 0.0, 0.0, 0.0)
    one = M.classification_metrics(_counts(spark, {(0, 0): 4}), ["g"]).collect()[0]
    assert (one["accuracy"], one["precision_macro"], one["recall_macro"], one["f1_macro"]) == (1.0, 1.0, 1.0, 1.0)
    cells = M.confusion_cells(_counts(spark, {(0, 0): 4}), ["g"]).collect()
    assert [(c["true_class"], c["predicted_class"], c["n"]) for c in cells] == [(0, 0, 4)]


def test_rounding_is_half_to_even(spark):
    r = M.rounded_report(M.classification_metrics(_counts(spark, {(0, 0): 13, (0, 1): 3}), ["g"]), ["g"]).collect()[0]
    assert r["accuracy"] == 0.812


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(0, 5000, 1, 7).select((F.col("id") % 13).alias("g"), (F.col("id") * 7919 % 5000).alias("v"))
    out = ordered_positions(df, ["v"], ["g"]).collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r["g"], []).append((r["v"], r["position"]))
    for rows in by_group.values():
        rows.sort()
        assert [p for _, p in rows] == list(range(1, len(rows) + 1))


def test_line_endings_and_spacing_parse_the_same(spark):
    # Made-up sensor lines, some deliberately corrupted, for this test only.
    fields = " ".join(["1", "7"] + [f"{i}.5" for i in range(24)])
    lines = [(f"train_X_b0001.txt", i + 1, t) for i, t in enumerate(
        [fields, fields + " ", fields + "  ", fields + "\r", fields.replace(" ", "  ", 3), fields + " NaN", fields.replace("2.5", "?")]
    )]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    classes = [r["line_class"] for r in classify_lines(df).orderBy("line_no").collect()]
    assert classes == ["good"] * 5 + ["bad_fields", "bad_token"]
    typed = sensor_rows(classify_lines(df)).collect()
    assert len({tuple(r[2:28]) for r in typed}) == 1 and typed[0]["subset"] == "X_b0001"


def _sensor_line(engine, cycle, base=1.0):
    """A made-up 26-field sensor line with two trailing spaces, for tests."""
    return " ".join([str(engine), str(cycle)] + [f"{base + i * 0.25:.2f}" for i in range(24)]) + "  "


def test_truth_lines_follow_position_not_value(spark):
    from wearline.plans.logs import truth_table

    # Made-up truth lines with a carriage return, padding and a blank line.
    lines = [("RUL_A_b1.txt", 1, "40"), ("RUL_A_b1.txt", 2, "5\r"), ("RUL_A_b1.txt", 3, " 29 "), ("RUL_A_b1.txt", 4, "")]
    lines += [("test_A_b1.txt", i, _sensor_line(e, 1)) for i, e in enumerate([1, 2, 3], start=1)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    got = {r["engine"]: (r["rul"], r["in_test_file"]) for r in truth_table(df).collect()}
    assert got == {1: (40, True), 2: (5, True), 3: (29, True)}


def test_two_subsets_keep_their_own_units_and_truth(spark):
    from wearline.plans.logs import log_feature_rows

    lines = []
    for subset, truth, life in (("A_b1", 7, 3), ("B_b1", 11, 4)):
        lines += [(f"test_{subset}.txt", c, _sensor_line(1, c, base=float(c))) for c in range(1, life + 1)]
        lines += [(f"train_{subset}.txt", c, _sensor_line(1, c, base=float(c * c))) for c in range(1, 6)]
        lines += [(f"RUL_{subset}.txt", 1, str(truth))]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    wide, kept, _ = log_feature_rows(df)
    test = {(r["subset"], r["cycle_time"]): r["rul"] for r in wide.where("split = 'test'").collect()}
    assert test[("A_b1", 3)] == 7 and test[("A_b1", 1)] == 9
    assert test[("B_b1", 4)] == 11 and test[("B_b1", 1)] == 14
    assert kept


@pytest.mark.parametrize("chunk_cycles", [4, 65536])
def test_chunked_minmax_matches_brute_force(spark, chunk_cycles):
    """Per-unit scaling is the same whether a history is one chunk or many."""
    rnd = random.Random(11)
    rows = [(u, c, rnd.choice([None, float(rnd.randint(0, 30))])) for u in (1, 2) for c in range(1, 40)]
    rows += [(3, c, 5.0) for c in range(1, 10)]
    df = clustered_by_chunk(spark.createDataFrame(rows, "unit_id long, cycle_time int, x double"), chunk_cycles)
    got = {(r["unit_id"], r["cycle_time"]): r["x_norm"] for r in minmax_per_unit(df, ["x"]).collect()}
    pdf = pd.DataFrame(rows, columns=["unit_id", "cycle_time", "x"])
    lo = pdf.groupby("unit_id")["x"].transform("min")
    hi = pdf.groupby("unit_id")["x"].transform("max")
    for (u, c, x), l, h in zip(rows, lo, hi):
        expected = None if x is None or h == l else (x - l) / (h - l)
        assert got[(u, c)] == (pytest.approx(expected) if expected is not None else None)


def test_truth_value_order_is_an_option(spark):
    from wearline.plans.logs import truth_values

    lines = [("RUL_A_b1.txt", 1, "40"), ("RUL_A_b1.txt", 2, "5"), ("RUL_A_b1.txt", 3, "29")]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    by_value = {r["engine"]: r["rul"] for r in truth_values(df, order="value").collect()}
    assert by_value == {1: 5, 2: 29, 3: 40}


def test_cast_columns_through_double(spark):
    from wearline.functions.columns import cast_columns

    df = spark.createDataFrame([("1.5", "2.25"), ("x", "7")], "a string, b string")
    got = cast_columns(df, ["a"], ["b"]).collect()
    assert [(r["a"], r["b"]) for r in got] == [(1, 2.25), (None, 7.0)]


def test_drop_low_variance_on_one_table(spark):
    from wearline.operators.selection import drop_low_variance

    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "v double, flat double")
    out, dropped = drop_low_variance(df, ["v", "flat"], 0.05)
    assert dropped == ["flat"] and out.columns == ["v"]


def test_row_folds_cover_all_folds(spark):
    from wearline.operators.models import row_folds

    df = spark.range(0, 500).select((F.col("id") % 5).alias("unit_id"), F.col("id").alias("cycle_time"))
    folds = {r["fold"] for r in row_folds(df, 4).select("fold").distinct().collect()}
    assert folds == {0, 1, 2, 3}


@pytest.mark.parametrize("value", [0.1, 0.7])
def test_a_constant_unit_has_no_scaled_values(spark, value):
    """Sums of equal readings round, which must not look like a change; also across chunks."""
    rows = [(unit, c // 5 if unit == 2 else 0, c, None if c == 7 else value) for unit in (1, 2) for c in range(1, 30)]
    df = spark.createDataFrame(rows, "unit_id long, chunk int, cycle_time int, x double")
    got = smooth_and_scale(df, ["x"]).collect()
    assert len(got) == len(rows)
    assert {r["x_rollingmean_4"] for r in got} == {value}
    assert {r["x_rollingmean_4_norm"] for r in got} == {None}


def test_smoothing_sends_flat_columns_to_python(spark):
    """Array columns would make the time of a batch grow with the square of its rows."""
    plan = smooth_and_scale(_rolling_frame(spark, [1.0, 2.0, 4.0]), ["x"])
    sent = plan._jdf.queryExecution().analyzed().children().head().schema().json()
    assert "array" not in sent and "struct" not in sent.removeprefix('{"type":"struct"')


def test_a_mean_of_zeros_has_the_sign_of_its_own_reading(spark):
    means = rolling_means(_rolling_frame(spark, [0.0, -0.0] * 20), ["x"]).orderBy("cycle_time").collect()
    assert [math.copysign(1, r["x_rollingmean_4"]) for r in means] == [1, -1] * 20


def test_missing_and_infinite_values_across_chunks(spark):
    """What a chunk borrows from earlier ones keeps missing and infinite values apart."""
    rows = [(1, 0, 1, None), (1, 0, 2, float("inf")), (1, 0, 3, float("nan")), (1, 1, 4, 2.0), (1, 1, 5, 4.0), (1, 1, 6, 6.0)]
    df = spark.createDataFrame(rows, "unit_id long, chunk int, cycle_time int, x double")
    got = [r["x_rollingmean_4"] for r in smooth_and_scale(df, ["x"]).orderBy("cycle_time").collect()]
    assert got == [None, math.inf, math.inf, math.inf, math.inf, 4.0]


def test_only_records_with_very_many_copies_are_collapsed(spark):
    """All others stay where they are, so that picking current readings shuffles the readings once."""
    rows = [(1, 10, 5)] * (MANY_COPIES + 1) + [(2, 10, 6)] * 2 + [(3, 11, 5)]
    readings = spark.createDataFrame(rows, "reading_id long, unit_id long, cycle_time int")
    got = collapse_copies(readings)
    assert got.columns == readings.columns
    assert sorted(tuple(r) for r in got.collect()) == [(1, 10, 5), (2, 10, 6), (2, 10, 6), (3, 11, 5)]


def test_a_value_missing_in_the_latest_delivery_is_not_taken_from_an_earlier_one(spark):
    time = [dt.datetime(2025, 1, day) for day in (1, 2, 3)]
    rows = [(1, 7, 5, time[0], 1.0, 2.0), (2, 7, 5, time[1], None, 4.0)]
    deliveries = spark.createDataFrame(rows, "reading_id long, unit_id long, cycle_time int, received_at timestamp, x double, y double")
    moments = spark.createDataFrame([(1, 7, 5, time[0]), (2, 7, 5, time[2])], "key long, unit_id long, cycle_time int, at timestamp")
    got = means_known_at(deliveries, moments, ["x", "y"]).collect()
    assert sorted(tuple(r) for r in got) == [(1, 1.0, 2.0), (2, None, 4.0)]
