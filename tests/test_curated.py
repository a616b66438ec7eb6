"""Curated tables: merges match the SQL statements and are idempotent and
independent of how deliveries are batched."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import duck_for
from wearline.plans import curated as C
from wearline.sources.tables import read_table


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_upsert_readings_matches_sql(spark, request, folder_name, tmp_path):
    folder = request.getfixturevalue(folder_name)
    got = C.upsert_readings(spark, folder, str(tmp_path / "t"))
    assert_same_rows(got, duck_for(folder).sql(C.UPSERT_READINGS_SQL))


@pytest.mark.parametrize("folder_name", ["sf01", "odd"])
def test_upsert_truth_matches_sql(spark, request, folder_name, tmp_path):
    folder = request.getfixturevalue(folder_name)
    got = C.upsert_rul_truth(spark, folder, str(tmp_path / "t"))
    assert_same_rows(got, duck_for(folder).sql(C.UPSERT_RUL_TRUTH_SQL))


def test_readings_batches_and_reruns_agree(spark, odd, tmp_path):
    readings = read_table(spark, odd, "cycle_readings")
    whole = C.apply_readings(spark, str(tmp_path / "whole"), readings)
    path = str(tmp_path / "batched")
    late = F.col("received_at") >= F.lit("2025-09-01").cast("timestamp")
    C.apply_readings(spark, path, readings.where(late))
    C.apply_readings(spark, path, readings.where(~late))
    again = C.apply_readings(spark, path, readings.where(late))
    cols = whole.columns
    assert again.select(*cols).exceptAll(whole).count() == 0
    assert whole.exceptAll(again.select(*cols)).count() == 0


def test_a_merge_leaves_other_units_files_alone(spark, odd, tmp_path):
    readings = read_table(spark, odd, "cycle_readings")
    path = str(tmp_path / "t")
    stored = C.apply_readings(spark, path, readings)
    before, files = stored.collect(), set(stored.inputFiles())
    after = C.apply_readings(spark, path, readings.where(F.col("unit_id") == before[0]["unit_id"]))
    assert sorted(map(str, after.collect())) == sorted(map(str, before))
    assert files & set(after.inputFiles()) and files - set(after.inputFiles())
