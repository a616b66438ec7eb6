"""The tuning, comparison and tree reports: grid points, one winner, and unit rows
that agree with the fleet's."""

from statistics import fmean, median

import pytest

from wearline.plans import training as TR

TREE_POINTS = {(d, b) for d in (5, 10) for b in (4, 8)}


@pytest.mark.parametrize(
    "job,model,params",
    [
        (TR.fit_logistic_alarm, "logistic", ["elasticNetParam=0.0, regParam=0.1", "elasticNetParam=0.0, regParam=0.3"]),
        (TR.fit_tree_alarm, "tree", ["maxDepth=4", "maxDepth=5"]),
        (TR.fit_forest_alarm, "forest", ["numTrees=10", "numTrees=20"]),
    ],
    ids=["logistic", "tree", "forest"],
)
def test_tuning_reports_one_winner_and_keeps_it(spark, sf001, tmp_path, job, model, params):
    rows = sorted(job(spark, sf001, str(tmp_path)).collect(), key=lambda r: r["grid_point"])
    assert [(r["model"], r["params"]) for r in rows] == [(model, p) for p in params]
    assert [r["mean_auc"] for r in rows if r["is_best"]] == [max(r["mean_auc"] for r in rows)]
    assert min(r["mean_auc"] for r in rows) > 0.5
    kept = TR.ML.load_model(spark, str(tmp_path))
    assert kept.stages[0].getInputCols() == TR.CLS_FEATURES


def _check_fleet_rows(rows):
    units = [r for r in rows if r["scope"] == "unit"]
    assert len({r["unit_id"] for r in units}) == len(units) > 0
    for scope, fold in (("median", median), ("mean", fmean)):
        (fleet,) = [r for r in rows if r["scope"] == scope]
        assert fleet["n_rows"] == len(units)
        assert fleet["rmse"] == pytest.approx(fold(r["rmse"] for r in units))


def test_tree_sweep_has_every_grid_point(spark, sf001):
    rows = TR.sweep_tree_rul(spark, sf001).collect()
    assert {(r["max_depth"], r["max_bins"]) for r in rows} == TREE_POINTS
    for point in TREE_POINTS:
        _check_fleet_rows([r for r in rows if (r["max_depth"], r["max_bins"]) == point])


@pytest.mark.parametrize("job", [TR.sweep_tree_rul, TR.compare_rul_models])
def test_reports_do_not_score_the_test_rows_again(spark, sf001, job):
    """Medians and means are made from the stored metrics of the units."""
    assert {f.split("/")[-3] for f in job(spark, sf001).inputFiles()} == {"unit_metrics"}


def test_regressors_are_compared_on_the_same_units(spark, sf001):
    rows = TR.compare_rul_models(spark, sf001).collect()
    parts = {m: [r for r in rows if r["model"] == m] for m in ("linear", "tree")}
    assert len(rows) == sum(map(len, parts.values()))
    for part in parts.values():
        _check_fleet_rows(part)
    assert {r["unit_id"] for r in parts["linear"]} == {r["unit_id"] for r in parts["tree"]}


def test_tree_report_describes_the_fitted_tree(spark, sf001):
    row = TR.fit_tree_rul(spark, sf001, max_depth=3).first()
    assert 1 <= row["depth"] <= 3 and row["num_nodes"] <= 15
    assert row["importance_sensor12"] + row["importance_sensor7"] == pytest.approx(1.0)


def test_classifier_comparison_averages_its_units(spark, sf001):
    rows = TR.compare_alarm_models(spark, sf001, folds={"logistic": 2, "tree": 2, "forest": 2}).collect()
    for model in ("logistic", "tree", "forest"):
        units = [r for r in rows if (r["model"], r["scope"]) == (model, "unit")]
        (fleet,) = [r for r in rows if (r["model"], r["scope"]) == (model, "fleet_mean")]
        for name in ("accuracy", "f1"):
            assert fleet[name] == pytest.approx(fmean(r[name] for r in units))
        assert 0.5 < fleet["cv_auc"] <= 1.0
