"""Model properties: unit-wise folds, tuned winners, probability ranges and
held-out accuracy on complete (run-to-failure) histories."""

import pytest
from pyspark.ml import Pipeline
from pyspark.sql import functions as F

from wearline.operators import models as ML
from wearline.plans import training as TR
from wearline.plans.feature_chain import feature_rows


@pytest.fixture(scope="module")
def features(spark, sf01):
    return feature_rows(spark, sf01)


def test_a_units_fold_is_the_same_in_any_amount_of_data(spark):
    rows = spark.range(0, 2300).select((F.col("id") % 230).alias("unit_id"), F.col("id").alias("cycle_time"))
    folds = {tuple(r) for r in ML.unit_folds(rows, 5).select("unit_id", "fold").distinct().collect()}
    assert len(folds) == 230
    assert {fold for _, fold in folds} == {0, 1, 2, 3, 4}
    few = ML.unit_folds(rows.where("unit_id < 3"), 5).select("unit_id", "fold").distinct().collect()
    assert len(few) == 3 and {tuple(r) for r in few} <= folds


def test_cross_validation_with_fewer_units_than_folds(spark):
    rows = spark.range(0, 120).select((F.col("id") % 3).alias("unit_id"), F.col("id").alias("cycle_time"), F.col("id").cast("double").alias("x"), (F.col("id") > 60).cast("double").alias("label"))
    result = ML.cross_validate(rows, ["x"], ML.tree_classifier_estimator(), [{"maxDepth": 1}, {"maxDepth": 2}], 10)
    assert 1 <= result.n_folds <= 3 and min(result.mean_auc) > 0.9
    alone = ML.cross_validate(rows.where("unit_id = 0"), ["x"], ML.tree_classifier_estimator(), [{"maxDepth": 1}], 10)
    assert alone.n_folds == 0 and alone.mean_auc[0] != alone.mean_auc[0]


def test_models_are_fitted_from_files_written_once(spark, features):
    """Not from the plan of the features, which every task of every fit would carry along."""
    train, test = (TR._rows(features, split, TR.CLS_FEATURES) for split in ("train", "test"))
    assert train.inputFiles() and {f.split("/split=")[0] for f in train.inputFiles()} == {f.split("/split=")[0] for f in test.inputFiles()}


def test_every_test_row_gets_an_alarm_row(spark, features):
    rows = TR.alarm_predictions(features, TR.tune_alarm_model(features, "tree", folds=2).model)
    test = features.wide.where("split = 'test'")
    assert rows.count() == test.count()
    missing = test.where(~F.coalesce(ML.is_complete(TR.CLS_FEATURES), F.lit(False))).count()
    assert rows.where("alarm_probability is null").count() == missing


def test_alarm_model_separates_held_out_run_to_failure_units(spark, features):
    """Fit on some run-to-failure units and score the complete histories of
    the others: the alarm zone is ranked far better than chance."""
    rows = TR._rows(features, "train", TR.CLS_FEATURES).withColumn("label", F.col("classification").cast("double"))
    split = ML.unit_folds(rows, 4)
    fit_rows, held = split.where("fold <> 0"), split.where("fold = 0")
    model = Pipeline(stages=[ML.assembler(TR.CLS_FEATURES), ML.tree_classifier_estimator()]).fit(fit_rows)
    auc = ML.auc_evaluator().evaluate(model.transform(held))
    assert auc > 0.7


def test_tuning_picks_the_best_mean_auc_and_probabilities_are_valid(spark, features):
    result = TR.tune_alarm_model(features, "tree", folds=3)
    assert result.best_index == max(range(len(result.mean_auc)), key=lambda i: result.mean_auc[i])
    assert [p["maxDepth"] for p in result.grid] == [4, 5]
    tree = result.model.stages[-1]
    assert tree.depth <= result.grid[result.best_index]["maxDepth"]
    test = TR._rows(features, "test", TR.CLS_FEATURES, label=None)
    probs = ML.alarm_probability(result.model.transform(test)).agg(
        F.min("alarm_probability"), F.max("alarm_probability"), F.count("*")
    ).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0 and probs[2] == test.count()


def test_linear_fit_reports_three_terms_and_saves_model(spark, sf001, tmp_path):
    path = str(tmp_path / "models")
    assert ML.load_model(spark, path) is None
    terms = TR.fit_linear_rul(spark, sf001, path).collect()
    assert [t["term"] for t in terms] == ["intercept"] + TR.REG_FEATURES
    model = ML.load_model(spark, path)
    assert model.stages[0].getInputCols() == TR.REG_FEATURES
    scored, refitted = (sorted(tuple(r) for r in TR.predict_rul(spark, sf001, m).select("unit_id", "cycle_time", "prediction").collect()) for m in (path, None))
    assert [r[:2] for r in scored] == [r[:2] for r in refitted]
    assert [r[2] for r in scored] == pytest.approx([r[2] for r in refitted])


def test_collinear_features_give_no_coefficients(spark):
    df = spark.createDataFrame([(float(i), 2.0 * i, 3.0 * i + 1) for i in range(10)], "a double, b double, y double")
    assert not ML.linear_is_identified(df, ["a", "b"])
    assert ML.linear_is_identified(df.withColumn("b", F.col("b") + F.sin("a")), ["a", "b"])


def test_fold_balance_report_covers_every_train_unit(spark, sf01, features):
    report = TR.fold_balance_report(spark, sf01).collect()
    rows = TR._rows(features, "train", TR.CLS_FEATURES)
    assert sorted(r["fold"] for r in report) == [0, 1, 2, 3, 4]
    assert sum(r["n_units"] for r in report) == rows.select("unit_id").distinct().count()
    assert sum(r["n_rows"] for r in report) == rows.count()
    dealt = ML.unit_folds(rows.select("unit_id").distinct(), 5).groupBy("fold").count().collect()
    assert {r["fold"]: r["n_units"] for r in report} == {r["fold"]: r["count"] for r in dealt}
