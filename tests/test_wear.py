"""Survival forecasts and wear onsets against plain Python on the same deviations."""

import numpy as np
import pytest

from tests.conftest import duck_for
from wearline.operators.survival import fit_weibull
from wearline.plans.regimes import DEVIATIONS
from wearline.plans.sql_parts import LABELLED
from wearline.plans.wear import predict_rul_censored, rising_sums, wear_onset_per_unit

CHANNELS = ["sensor3", "sensor4", "sensor7", "sensor12", "sensor17"]


def deviations(folder):
    """Wide deviations of train and test units with their labels, in cycle order."""
    columns = ", ".join(f"max(deviation) FILTER (WHERE channel = '{c}') AS {c}" for c in CHANNELS)
    return duck_for(folder).sql(f"""
        SELECT * FROM (SELECT unit_id, split, cycle_time, {columns} FROM ({DEVIATIONS}) GROUP BY ALL)
        JOIN (SELECT unit_id, cycle_time, rul FROM ({LABELLED})) USING (unit_id, cycle_time) ORDER BY unit_id, cycle_time""").df()


def log_likelihood(rows, at):
    intercept, *weights, scale = at
    z = (np.log(rows["t"]) - intercept - rows[CHANNELS].to_numpy() @ weights) / scale
    return (rows["w"] * (rows["ended"] * (z - np.log(scale)) - np.exp(z))).sum()


def test_forecasts_come_from_the_most_likely_model(spark, sf01):
    d = deviations(sf01)
    d[CHANNELS] = d.groupby("unit_id")[CHANNELS].rolling(4, min_periods=1).mean().reset_index(drop=True)
    d["t"] = d.groupby("unit_id")["cycle_time"].transform("max") - d["cycle_time"] + 1
    d = d.dropna(subset=CHANNELS)
    d["w"], d["ended"] = 1 / d.groupby("unit_id")["t"].transform("size"), (d["split"] == "train").astype(int)
    table = spark.createDataFrame(d[[*CHANNELS, "t", "ended", "w"]])
    model = fit_weibull(table, CHANNELS, "t", "ended", "w")
    best = np.array([model.intercept, *model.weights, model.scale])
    peak = log_likelihood(d, best)
    for k in range(len(best)):
        for step in (-1e-3, 1e-3):
            assert log_likelihood(d, best + step * np.eye(len(best))[k]) < peak

    last = d[d["split"] == "test"].groupby("unit_id").tail(1)
    median = np.exp(best[0] + last[CHANNELS].to_numpy() @ best[1:-1] + best[-1] * np.log(np.log(2))) - 1
    want = {u: (c, m, None if np.isnan(r) else r) for u, c, m, r in zip(last["unit_id"], last["cycle_time"], median, last["rul"].astype(float), strict=True)}
    got = {r["unit_id"]: r for r in predict_rul_censored(spark, sf01).collect()}
    assert set(got) == set(want)
    for unit, (cycle, forecast, truth) in want.items():
        assert (got[unit]["cycle_time"], got[unit]["truth_rul"]) == (cycle, truth)
        assert got[unit]["predicted_rul"] == pytest.approx(forecast, rel=1e-5)


def test_no_single_best_model(spark):
    schema = "x double, t int, ended int, w double"
    running = spark.createDataFrame([(float(k), k, 0, 1.0) for k in range(1, 9)], schema)
    flat = spark.createDataFrame([(2.0, k, 1, 1.0) for k in range(1, 9)], schema)
    assert fit_weibull(running, ["x"], "t", "ended", "w") is None
    assert fit_weibull(flat, ["x"], "t", "ended", "w") is None
    assert fit_weibull(flat.limit(0), ["x"], "t", "ended", "w") is None


def rising(values, slack=0.5):
    level, out = 0.0, []
    for v in values:
        new = level if v is None or np.isnan(v) else max(0.0, level + v - slack)
        out.append((new, level == 0 < new))
        level = new
    return out


@pytest.mark.parametrize("per_chunk", [1, 7, 1000])
def test_sums_pass_between_chunks(spark, per_chunk):
    pick = np.random.default_rng(5)
    values = {u: [None if pick.random() < 0.1 else round(float(x) * 8) / 8 for x in pick.normal(0.4, 1, 200)] for u in range(5)}
    rows = [(u, c // per_chunk, c, v) for u, vs in values.items() for c, v in enumerate(vs)]
    got = rising_sums(spark.createDataFrame(rows, "unit_id long, chunk int, cycle_time int, d double"), "d", 0.5).collect()
    found = {(r["unit_id"], r["cycle_time"]): (r["level"], r["lifted"]) for r in got}
    assert found == {(u, c): state for u, vs in values.items() for c, state in enumerate(rising(vs))}


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_wear_onsets(spark, request, folder_name):
    folder = request.getfixturevalue(folder_name)
    want = {}
    for unit, d in deviations(folder).groupby("unit_id"):
        onset, want[unit] = None, (None, None, None)
        for cycle, rul, (level, lifted) in zip(d["cycle_time"], d["rul"].astype(float), rising(d["sensor4"]), strict=True):
            onset = cycle if lifted else onset
            if level > 5:
                want[unit] = (onset, cycle, None if np.isnan(rul) else rul)
                break
    got = {r["unit_id"]: tuple(r)[1:] for r in wear_onset_per_unit(spark, folder).collect()}
    assert got == want and any(v[0] is not None for v in want.values())
