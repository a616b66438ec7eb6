"""Streaming jobs: after all input, with a stop and restart in between and
input split over many micro-batches, the result equals the batch job."""

import glob
import os
import shutil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from tests.conftest import duck_for
from wearline.operators.models import load_model
from wearline.plans.sql_parts import CURRENT_READINGS, LABELLED, rolling_mean
from wearline.sources.tables import read_table
from wearline.streaming.sessions import stream_operating_sessions


def _land(df, folder, parts, order):
    """Write ``df`` as ``parts`` Parquet files in ``order``, one file per slice."""
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(*order)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_slice") == i).drop("_slice").coalesce(1).write.mode("overwrite").parquet(f"{folder}/part{i:03d}")


def _folder_files(src, dst, first, last):
    """Land slices ``first``..``last`` in the folder the stream reads."""
    os.makedirs(dst, exist_ok=True)
    for i in range(first, last + 1):
        for f in glob.glob(f"{src}/part{i:03d}/*.parquet"):
            shutil.copy(f, f"{dst}/part{i:03d}.parquet")


@pytest.fixture(scope="module")
def landed_readings(spark, odd, tmp_path_factory):
    src = str(tmp_path_factory.mktemp("readings_src"))
    _land(read_table(spark, odd, "cycle_readings"), src, 6, ["received_at", "reading_id"])
    return src


def _run_in_two_steps(job, spark, odd, src, tmp_path):
    landing = str(tmp_path / "landing")
    table, progress = str(tmp_path / "table"), str(tmp_path / "progress")
    _folder_files(src, landing, 1, 3)
    job(spark, odd, table=table, checkpoint=progress, folder=landing, max_files_per_trigger=1)
    _folder_files(src, landing, 4, 6)
    return job(spark, odd, table=table, checkpoint=progress, folder=landing, max_files_per_trigger=1)


def exact_scores(folder):
    """The fixed alarm model and its scores with numpy, by Newton steps to the optimum."""
    channels = ["sensor3", "sensor4", "sensor7", "sensor12", "sensor17"]
    mean4 = ", ".join(f"{rolling_mean('unit_id', c)} AS {c}" for c in channels)
    con = duck_for(folder)
    rows = con.sql(f"SELECT unit_id, cycle_time, {mean4} FROM ({CURRENT_READINGS}) ORDER BY unit_id, cycle_time").df()
    units = rows.groupby("unit_id")[channels]
    low, high = units.transform("min"), units.transform("max")
    rows[channels] = (rows[channels] - low) / (high - low).where(high > low)
    labels = con.sql(f"SELECT unit_id, cycle_time, classification FROM ({LABELLED}) WHERE split = 'train'").df()
    train = rows.merge(labels, on=["unit_id", "cycle_time"]).dropna(subset=channels)
    x, y = train[channels].to_numpy(), train["classification"].to_numpy()
    spread = x.std(axis=0, ddof=1)
    z = np.c_[np.ones(len(x)), x / spread]
    penalty = np.diag([0] + [0.1] * 5)
    w = np.zeros(6)
    for _ in range(50):
        p = 1 / (1 + np.exp(-z @ w))
        w -= np.linalg.solve((z * (p * (1 - p))[:, None]).T @ z / len(z) + penalty, z.T @ (p - y) / len(z) + penalty @ w)
    last = rows.dropna(subset=channels).groupby("unit_id").tail(1)
    p = 1 / (1 + np.exp(-np.c_[np.ones(len(last)), last[channels] / spread] @ w))
    found = {u: (c, q) for u, c, q in zip(last["unit_id"], last["cycle_time"], p, strict=True)}
    return {u: found.get(u, (None, None)) for u in rows["unit_id"].unique()}


def test_operating_sessions(spark, odd, landed_readings, tmp_path):
    got = _run_in_two_steps(stream_operating_sessions, spark, odd, landed_readings, tmp_path)
    con = duck_for(odd)
    gaps = dict(con.sql("""SELECT unit_id, 1.5 * mean_cycle_hours * 3600 FROM fleet_units u
                           JOIN fleet_catalog c ON upper(trim(u.fleet_code)) = c.fleet_code""").fetchall())
    want, last = [], None
    for unit, at, _ in con.sql("SELECT DISTINCT unit_id, recorded_at, reading_id FROM cycle_readings ORDER BY ALL").fetchall():
        if unit in gaps:
            if last and last[0] == unit and (at - last[2]).total_seconds() <= gaps[unit]:
                last[2:] = [at, last[3] + 1]
            else:
                last = [unit, at, at, 1]
                want.append(last)
    assert sorted([r[0], r[1].replace(tzinfo=None), r[2].replace(tzinfo=None), r[3]] for r in got.collect()) == [
        [u, a.replace(tzinfo=None), b.replace(tzinfo=None), n] for u, a, b, n in want
    ]
