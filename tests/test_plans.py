"""Plan shape of the feature chain: after the labelled readings are
materialised, nothing reshuffles the readings themselves, and no Python
runs on rows."""

from wearline.plans.feature_chain import feature_rows
from wearline.plans.logs import log_feature_rows
from wearline.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _nodes(plan: str):
    out = []
    for line in plan.splitlines():
        text = line.lstrip(" :+-|")
        if text:
            out.append((len(line) - len(text), text))
    return out


def _raw_shuffles(plan: str) -> list[str]:
    """Exchanges that move rows of a scan without an aggregate in between."""
    nodes = _nodes(plan)
    found = []
    for j, (depth, text) in enumerate(nodes):
        if not text.startswith("Scan"):
            continue
        level = depth
        for i in range(j - 1, -1, -1):
            d, t = nodes[i]
            if d >= level:
                continue
            level = d
            if "Aggregate" in t:
                break
            if t.startswith("Exchange"):
                found.append(t)
                break
    return found


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_telemetry_features_do_not_reshuffle_readings(spark, sf001):
    plan = _plan(feature_rows(spark, sf001).table())
    assert _raw_shuffles(plan) == []
    assert not any(p in plan for p in PYTHON_NODES)


def test_log_features_do_not_reshuffle_lines(spark, sf001):
    wide, _, _ = log_feature_rows(read_table(spark, sf001, "log_lines"))
    plan = _plan(wide)
    assert _raw_shuffles(plan) == []
    assert not any(p in plan for p in PYTHON_NODES)


def test_only_the_named_channels_are_kept_for_features(spark, sf001):
    every, some = feature_rows(spark, sf001), feature_rows(spark, sf001, channels=["sensor3", "sensor1"])
    assert [c for c in some.labelled.columns if c.startswith("sensor")] == ["sensor3", "sensor1"]
    assert some.kept == [c for c in ["sensor3", "sensor1"] if c in every.kept]
    assert some.table().exceptAll(every.table().select(some.table().columns)).isEmpty()


def test_features_without_a_channel_that_varies(spark, sf001):
    features = feature_rows(spark, sf001, threshold=1e9, channels=["sensor3"])
    assert features.kept == [] and features.table().count() == features.labelled.count() > 0
