"""The jobs leave their tables, quarantines and reports where the caller asks."""

import pytest
from pyspark.errors import AnalysisException

from tests.conftest import duck_for
from wearline.plans import logs as L
from wearline.plans import telemetry as T
from wearline.plans import training as TR
from wearline.plans.feature_chain import read_features
from wearline.schema import CHANNELS


def _stored(spark, path, fmt="parquet"):
    reader = spark.read.option("header", True).option("inferSchema", True) if fmt == "csv" else spark.read
    return reader.format(fmt).load(str(path))


def test_labelled_readings_are_saved_once(spark, sf001, tmp_path):
    path = str(tmp_path / "labelled")
    returned = T.label_readings(spark, sf001, path)
    stored = _stored(spark, path).select(returned.columns)
    n = stored.count()
    assert stored.exceptAll(returned).count() == 0 and n == returned.count() > 0
    with pytest.raises(AnalysisException):
        T.label_readings(spark, sf001, path)
    assert T.label_readings(spark, sf001, path, mode="overwrite").count() == n


@pytest.mark.parametrize("fmt", ["parquet", "csv"])
def test_features_are_saved_with_the_dropped_channels(spark, sf001, tmp_path, fmt):
    rows = T.prepare_features_telemetry(spark, sf001, str(tmp_path), fmt)
    wide = _stored(spark, tmp_path / "features", fmt)
    dropped = [tuple(r) for r in _stored(spark, tmp_path / "dropped_channels").collect()]
    flat = {channel for _, channel, _ in dropped}
    assert {c for c in CHANNELS if c not in wide.columns} == flat
    assert len(dropped) == 2 * len(flat)
    assert all(any(c == channel and (v is None or v <= 0.05) for _, c, v in dropped) for channel in flat)
    assert rows.count() == wide.count() * (len(CHANNELS) - len(flat))


def test_exported_table_holds_both_splits(spark, sf001, tmp_path):
    table = T.export_feature_table(spark, sf001, str(tmp_path / "parquet"))
    text = T.export_feature_table(spark, sf001, str(tmp_path / "csv"), "csv")
    assert {r["split"] for r in table.select("split").distinct().collect()} == {"train", "test"}
    assert table.schema == text.schema
    assert table.fillna(-1.0).exceptAll(text.fillna(-1.0)).count() == 0


def test_models_train_from_an_exported_table(spark, sf001, tmp_path):
    T.export_feature_table(spark, sf001, str(tmp_path), "csv")
    fitted = TR.fit_linear_rul(spark, sf001, features=read_features(spark, str(tmp_path), "csv")).collect()
    direct = TR.fit_linear_rul(spark, sf001).collect()
    assert [r["term"] for r in fitted] == [r["term"] for r in direct]
    assert [r["coefficient"] for r in fitted] == pytest.approx([r["coefficient"] for r in direct])


def test_bad_lines_are_saved_beside_the_typed_tables(spark, sf01, tmp_path):
    typed = L.ingest_sensor_logs(spark, sf01, str(tmp_path / "log"))
    truth = L.ingest_rul_truth(spark, sf01, str(tmp_path / "truth"))
    assert _stored(spark, tmp_path / "log/typed").count() == typed.count() > 0
    assert _stored(spark, tmp_path / "truth/truth").count() == truth.count() > 0
    report = duck_for(sf01).sql(L.LOG_LINE_VALIDATION_REPORT_SQL).df().groupby("role")[["n_bad_fields", "n_bad_tokens"]].sum().sum(axis=1)
    assert _stored(spark, tmp_path / "log/quarantine").count() == report["train"] + report["test"] > 0
    assert _stored(spark, tmp_path / "truth/quarantine").count() == report["truth"]


def test_a_folder_of_files_gives_the_tables_of_its_lines(spark, sf001, tmp_path):
    landed = tmp_path / "landed"
    landed.mkdir()
    files = {}
    for name, _, line in sorted(tuple(r) for r in spark.read.parquet(f"{sf001}/log_lines.parquet").collect()):
        files.setdefault(name, []).append(f"{line}\n")
    for name, lines in files.items():
        (landed / name).write_bytes("".join(lines).encode())
    L.ingest_folder(spark, str(landed), str(tmp_path / "tables"))
    L.features_from_folder(spark, str(landed), str(tmp_path / "features"))
    typed = L.ingest_sensor_logs(spark, sf001)
    stored = _stored(spark, tmp_path / "tables/sensor_logs/typed").select(typed.columns)
    assert typed.exceptAll(stored).count() == 0 and stored.count() == typed.count()
    truth = L.ingest_rul_truth(spark, sf001)
    assert truth.exceptAll(_stored(spark, tmp_path / "tables/rul_truth/truth")).count() == 0
    assert _stored(spark, tmp_path / "features/features", "csv").count() == typed.count()
