"""Training, tuning and scoring of the remaining-life and alarm models on
the telemetry feature rows, and their per-unit and fleet reports.

Regressors use the smoothed, per-unit scaled sensor12 and sensor7;
classifiers sensors 3, 4, 7, 12 and 17.  Models are fitted on train units
only and evaluated on test units with known truth.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.operators import metrics as M
from wearline.operators import models as ML
from wearline.plans.feature_chain import FeatureRows, feature_rows
from wearline.plans.sql_parts import FEATURES_LONG
from wearline.schema import CLASSIFICATION_CHANNELS, CYCLE, REGRESSION_CHANNELS, UNIT, mean_col, norm_col
from wearline.session import checkpoint_root, scratch_path
from wearline.sources.tables import saved

REG_FEATURES = [norm_col(c) for c in REGRESSION_CHANNELS]
CLS_FEATURES = [norm_col(c) for c in CLASSIFICATION_CHANNELS]


def feature_set(channels: list[str], stage: str = "norm") -> list[str]:
    """Model inputs for the channels: the per-unit scaled means (``norm``,
    the default) or the unscaled rolling means (``mean``), which do not
    look ahead in a unit's history."""
    if stage == "norm":
        return [norm_col(c) for c in channels]
    if stage == "mean":
        return [mean_col(c) for c in channels]
    raise ValueError(f"unknown feature stage {stage!r}")

# Grids of the tuned models.
LINEAR_GRID = [{"regParam": 0.0, "elasticNetParam": 0.0}]
TREE_RUL_GRID = [{"maxDepth": d, "maxBins": b} for d in (5, 10) for b in (4, 8)]
LOGISTIC_GRID = [{"regParam": 0.1, "elasticNetParam": 0.0}, {"regParam": 0.3, "elasticNetParam": 0.0}]
TREE_ALARM_GRID = [{"maxDepth": 4}, {"maxDepth": 5}]
FOREST_GRID = [{"numTrees": 10}, {"numTrees": 20}]
ALARM_FOLDS = {"logistic": 10, "tree": 5, "forest": 5}


def _has(features: FeatureRows, columns: list[str]) -> bool:
    return all(c in features.feature_columns for c in columns)


def _training_rows(features: FeatureRows, columns: list[str]) -> DataFrame:
    """Keys, labels and the given features of both splits, written to scratch once per job.

    Fits, folds and evaluations start hundreds of small stages.  From files these are short
    plans over few tasks, while a cached frame would bring the whole plan of the features,
    and its metrics, into every task."""
    written = features.__dict__.setdefault("_written", {})
    key = tuple(columns)
    if key not in written:
        narrow = features.with_columns(columns)
        written[key] = saved(narrow, scratch_path(narrow.sparkSession, "training_rows"), "split")
    return written[key]


def _rows(features: FeatureRows, split: str, columns: list[str], label: str | None = "rul") -> DataFrame:
    """Complete rows of one split with the given features."""
    rows = _training_rows(features, columns).where(F.col("split") == split)
    return ML.complete_rows(rows, columns, label).select(UNIT, CYCLE, "rul", "classification", *columns)


# ------------------------------------------------------------ regression

def fit_linear_model(features: FeatureRows, reg_param: float = 0.0, elastic_net: float = 0.0,
                     columns: list[str] | None = None):
    """The linear remaining-life model fitted on train rows, or None when
    its features were pruned or it is not identified."""
    columns = columns or REG_FEATURES
    if not _has(features, columns):
        return None, None
    train = _rows(features, "train", columns)
    if reg_param == 0.0 and not ML.linear_is_identified(train, columns):
        return None, train
    return ML.linear_pipeline(columns, "rul", reg_param, elastic_net).fit(train), train


def models_folder(spark: SparkSession, kind: str) -> str:
    """Where models of this kind are kept unless the caller names a folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/wearline/models/{kind}"


def fit_linear_rul(spark: SparkSession, root: str, models: str | None = None, features: FeatureRows | None = None) -> DataFrame:
    """Least-squares coefficients of remaining life on the scaled, smoothed
    sensor12 and sensor7.  The fitted pipeline is kept in the folder ``models``
    for ``predict_rul``.  ``features`` from a saved table (``read_features``) take
    the place of the readings under ``root``."""
    features = features or feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    model, train = fit_linear_model(features)
    schema = "term string, coefficient double, n_rows long"
    if train is None:
        return spark.createDataFrame([], schema)
    n = train.count()
    if model is None:
        rows = [(t, None, n) for t in ["intercept"] + REG_FEATURES]
    else:
        ML.save_model(model, models or models_folder(spark, "linear_rul"))
        rows = [(t, w, n) for t, w in ML.linear_terms(model, REG_FEATURES)]
    return spark.createDataFrame(rows, schema)


def _test_fit(scored: DataFrame) -> dict:
    row = M.regression_metrics(scored.select(F.col("rul").alias("y"), F.col("prediction").alias("p"), F.lit(1).alias("_g")), ["_g"]).first()
    return {"rmse": row["rmse"], "r2": row["r2"]} if row else {"rmse": None, "r2": None}


def sweep_linear_rul(spark: SparkSession, root: str, grid: list[dict] | None = None) -> DataFrame:
    """Coefficients and held-out error of the linear model at each penalty point."""
    features = feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    schema = "reg_param double, elastic_net_param double, intercept double, w_sensor12 double, w_sensor7 double, rmse double, r2 double"
    if not _has(features, REG_FEATURES):
        return spark.createDataFrame([], schema)
    test = _rows(features, "test", REG_FEATURES)
    out = []
    for point in grid or LINEAR_GRID:
        model, _ = fit_linear_model(features, point["regParam"], point["elasticNetParam"])
        if model is None:
            out.append((point["regParam"], point["elasticNetParam"], None, None, None, None, None))
            continue
        terms = dict(ML.linear_terms(model, REG_FEATURES))
        fit = _test_fit(model.transform(test))
        out.append(
            (float(point["regParam"]), float(point["elasticNetParam"]), terms["intercept"], terms[REG_FEATURES[0]],
             terms[REG_FEATURES[1]], fit["rmse"], fit["r2"])
        )
    return spark.createDataFrame(out, schema)


def predict_rul(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """The linear model's remaining-life prediction for every complete test row, unclipped.

    The model is the latest in the folder ``models``, or fitted anew without one.  No row is complete when a feature was pruned.  A model that the train rows do
    not determine predicts NULL.
    """
    features = feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    if not _has(features, REG_FEATURES):
        return spark.createDataFrame([], f"{UNIT} long, {CYCLE} int, rul int, prediction double")
    model = ML.load_model(spark, models) if models else fit_linear_model(features)[0]
    test = _rows(features, "test", REG_FEATURES, label=None)
    if model is None:
        return test.select(UNIT, CYCLE, "rul", F.lit(None).cast("double").alias("prediction"))
    return model.transform(test).select(UNIT, CYCLE, "rul", "prediction")


def predict_rul_last_cycle(spark: SparkSession, root: str) -> DataFrame:
    """One prediction per test unit at its last observed cycle, beside the truth."""
    pred = predict_rul(spark, root)
    last = pred.groupBy(UNIT).agg(
        F.max(CYCLE).alias("last_cycle"),
        F.max_by("prediction", CYCLE).alias("predicted_rul"),
        F.max_by("rul", CYCLE).alias("truth_rul"),
    )
    return last.select(
        UNIT, "last_cycle", "predicted_rul", "truth_rul", (F.col("predicted_rul") - F.col("truth_rul")).alias("error")
    )


def _test_report(test: DataFrame, models: list[tuple[dict, PipelineModel]]) -> DataFrame:
    """Per-unit metrics of every model on the test rows, and their median and mean over units.

    Each model comes with the columns that name it in the report.  The rows are read and scored
    once for all models; the fleet's figures are made from the stored metrics of its units."""
    scored = test.withColumnRenamed("rul", "y")
    for i, (_, model) in enumerate(models):
        scored = model.transform(scored).drop(ML.FEATURES).withColumnRenamed("prediction", f"p{i}")
    named = [[F.lit(v).alias(k) for k, v in name.items()] for name, _ in models]
    names = list(models[0][0])
    predictions = F.array(*[F.struct(*name, F.col(f"p{i}").alias("p")) for i, name in enumerate(named)])
    rows = scored.where(F.col("y").isNotNull()).select(UNIT, "y", F.inline(predictions))
    per_unit = saved(M.regression_metrics(rows, [*names, UNIT]), scratch_path(test.sparkSession, "unit_metrics"))
    medians = M.medians(per_unit, names, M.REGRESSION_METRICS)
    means = per_unit.groupBy(*names).agg(F.count(F.lit(1)).alias("n_units"), *[F.avg(m).alias(f"mean_{m}") for m in M.REGRESSION_METRICS])
    # a model without test rows has a mean over no units
    every = test.sparkSession.range(1).select(F.inline(F.array(*[F.struct(*name) for name in named])))
    means = every.join(means, names, "left").withColumn("n_units", F.coalesce("n_units", F.lit(0)))
    report = per_unit.select(*names, F.lit("unit").alias("scope"), UNIT, "n_rows", *M.REGRESSION_METRICS)
    for scope, fleet in (("median", medians), ("mean", means)):
        report = report.unionByName(fleet.select(
            *names, F.lit(scope).alias("scope"), F.lit(None).cast("long").alias(UNIT), F.col("n_units").alias("n_rows"),
            *[F.col(f"{scope}_{m}").alias(m) for m in M.REGRESSION_METRICS]
        ))
    return report


def fit_tree_rul(spark: SparkSession, root: str, max_depth: int = 5, max_bins: int = 32) -> DataFrame:
    """A regression tree of remaining life on the scaled, smoothed sensor12
    and sensor7: its shape, feature importances and held-out error."""
    features = feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    schema = ("max_depth int, max_bins int, depth int, num_nodes int, importance_sensor12 double, "
              "importance_sensor7 double, n_train_rows long, test_rmse double, test_r2 double")
    if not _has(features, REG_FEATURES):
        return spark.createDataFrame([], schema)
    train = _rows(features, "train", REG_FEATURES)
    model = ML.tree_regressor_pipeline(REG_FEATURES, "rul", max_depth, max_bins).fit(train)
    tree = model.stages[-1]
    fit = _test_fit(model.transform(_rows(features, "test", REG_FEATURES)))
    imp = tree.featureImportances
    row = (max_depth, max_bins, tree.depth, tree.numNodes, float(imp[0]), float(imp[1]), train.count(), fit["rmse"], fit["r2"])
    return spark.createDataFrame([row], schema)


def sweep_tree_rul(spark: SparkSession, root: str, grid: list[dict] | None = None) -> DataFrame:
    """Per-unit, median and mean test metrics of regression trees at every
    (max depth, max bins) point, choosing no winner."""
    features = feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    if not _has(features, REG_FEATURES):
        schema = "max_depth int, max_bins int, scope string, unit_id long, n_rows long, mse double, rmse double, mae double, r2 double"
        return spark.createDataFrame([], schema)
    train = _rows(features, "train", REG_FEATURES)
    test = _rows(features, "test", REG_FEATURES)
    models = []
    for point in grid or TREE_RUL_GRID:
        model = ML.tree_regressor_pipeline(REG_FEATURES, "rul", point["maxDepth"], point["maxBins"]).fit(train)
        models.append(({"max_depth": point["maxDepth"], "max_bins": point["maxBins"]}, model))
    return _test_report(test, models)


def compare_rul_models(spark: SparkSession, root: str, stage: str = "norm") -> DataFrame:
    """Linear and tree regressors trained on train units: per-unit, median
    and mean test metrics side by side.  ``stage="mean"`` uses the unscaled
    rolling means instead of the per-unit scaled ones."""
    features = feature_rows(spark, root, channels=REGRESSION_CHANNELS)
    columns = feature_set(REGRESSION_CHANNELS, stage)
    if not _has(features, columns):
        schema = "model string, scope string, unit_id long, n_rows long, mse double, rmse double, mae double, r2 double"
        return spark.createDataFrame([], schema)
    train = _rows(features, "train", columns)
    test = _rows(features, "test", columns)
    linear, _ = fit_linear_model(features, columns=columns)
    tree = ML.tree_regressor_pipeline(columns).fit(train)
    return _test_report(test, [({"model": name}, model) for name, model in (("linear", linear), ("tree", tree)) if model is not None])


# -------------------------------------------------------- classification

_ESTIMATORS = {
    "logistic": (ML.logistic_estimator, LOGISTIC_GRID),
    "tree": (ML.tree_classifier_estimator, TREE_ALARM_GRID),
    "forest": (ML.forest_estimator, FOREST_GRID),
}


def tune_alarm_model(features: FeatureRows, kind: str, folds: int | None = None,
                     columns: list[str] | None = None, fold_by: str = "unit") -> ML.TuningResult | None:
    """Cross-validate one classifier over its grid on train rows, folds by unit."""
    columns = columns or CLS_FEATURES
    if not _has(features, columns):
        return None
    make, grid = _ESTIMATORS[kind]
    train = _rows(features, "train", columns).withColumn("label", F.col("classification").cast("double"))
    return ML.cross_validate(train, columns, make(), grid, folds or ALARM_FOLDS[kind], fold_by=fold_by)


def _tuning_report(spark: SparkSession, kind: str, result: ML.TuningResult | None) -> DataFrame:
    schema = "model string, grid_point int, params string, mean_auc double, std_auc double, n_folds int, is_best boolean"
    if result is None:
        return spark.createDataFrame([], schema)
    rows = [
        (kind, i, ", ".join(f"{k}={v}" for k, v in sorted(p.items())), float(m), float(s), result.n_folds, i == result.best_index)
        for i, (p, m, s) in enumerate(zip(result.grid, result.mean_auc, result.std_auc))
    ]
    return spark.createDataFrame(rows, schema)


def _fit_alarm(spark: SparkSession, root: str, kind: str, models: str | None, features: FeatureRows | None) -> DataFrame:
    features = features or feature_rows(spark, root, channels=CLASSIFICATION_CHANNELS)
    result = tune_alarm_model(features, kind)
    if result is not None:
        ML.save_model(result.model, models or models_folder(spark, f"alarm_{kind}"))
    return _tuning_report(spark, kind, result)


def fit_logistic_alarm(spark: SparkSession, root: str, models: str | None = None, features: FeatureRows | None = None) -> DataFrame:
    """Binomial logistic alarm model tuned over penalty 0.1 and 0.3 by 10-fold AUC."""
    return _fit_alarm(spark, root, "logistic", models, features)


def fit_tree_alarm(spark: SparkSession, root: str, models: str | None = None, features: FeatureRows | None = None) -> DataFrame:
    """Classification tree tuned over max depth 4 and 5 by 5-fold AUC."""
    return _fit_alarm(spark, root, "tree", models, features)


def fit_forest_alarm(spark: SparkSession, root: str, models: str | None = None, features: FeatureRows | None = None) -> DataFrame:
    """Random forest tuned over 10 and 20 trees by 5-fold AUC."""
    return _fit_alarm(spark, root, "forest", models, features)


def cross_validate_grid(spark: SparkSession, root: str, kind: str = "tree", folds: int = 5) -> DataFrame:
    """Mean and spread of k-fold AUC per grid point of a classifier, folds
    drawn by unit, the best point marked and refitted on all train rows."""
    features = feature_rows(spark, root, channels=CLASSIFICATION_CHANNELS)
    report = _tuning_report(spark, kind, tune_alarm_model(features, kind, folds))
    return report


def predict_alarm(spark: SparkSession, root: str, kind: str = "logistic", models: str | None = None) -> DataFrame:
    """Alarm probability and predicted zone of a classifier for every test row,
    NULL where a feature is missing or was pruned.

    The classifier is the latest in the folder ``models``, or tuned anew without one.
    """
    features = feature_rows(spark, root, channels=CLASSIFICATION_CHANNELS)
    if models:
        return alarm_predictions(features, ML.load_model(spark, models))
    result = tune_alarm_model(features, kind)
    return alarm_predictions(features, result and result.model)


def alarm_predictions(features: FeatureRows, model: PipelineModel | None) -> DataFrame:
    """Every test row of ``features`` with the classifier's output."""
    columns = [UNIT, CYCLE, "rul", "classification", "alarm_probability", "predicted_alarm"]
    whole = _training_rows(features, CLS_FEATURES) if _has(features, CLS_FEATURES) else features.wide
    test = whole.where(F.col("split") == "test")
    none = {"alarm_probability": F.lit(None).cast("double"), "predicted_alarm": F.lit(None).cast("int")}
    if model is None or not _has(features, CLS_FEATURES):
        return test.withColumns(none).select(columns)
    present = F.coalesce(ML.is_complete(CLS_FEATURES), F.lit(False))
    scored = ML.alarm_probability(model.transform(test.where(present)))
    return scored.select(columns).unionByName(test.where(~present).withColumns(none).select(columns))


def _alarm_report(scored: DataFrame, kind: str) -> DataFrame:
    rows = scored.where(F.col("rul").isNotNull()).select(
        UNIT, F.col("classification").alias("label"), F.col("predicted_alarm").alias("pred")
    )
    group = [UNIT]
    report = M.rounded_report(M.classification_metrics(M.confusion_counts(rows, group), group), group)
    fleet = report.agg(F.count(F.lit(1)).alias("n_units"), *[F.avg(m).alias(m) for m in M.CLASSIFICATION_REPORT])
    unit_rows = report.select(F.lit(kind).alias("model"), F.lit("unit").alias("scope"), UNIT, *M.CLASSIFICATION_REPORT)
    fleet_rows = fleet.select(F.lit(kind).alias("model"), F.lit("fleet_mean").alias("scope"),
                              F.lit(None).cast("long").alias(UNIT), *M.CLASSIFICATION_REPORT)
    return unit_rows.unionByName(fleet_rows)


def compare_alarm_models(spark: SparkSession, root: str, folds: dict | None = None, stage: str = "norm") -> DataFrame:
    """Logistic, tree and forest classifiers tuned by unit-fold AUC: per-unit
    accuracy and macro metrics on test units (rounded) and their fleet means,
    with each model's cross-validated AUC.  ``stage="mean"`` uses the
    unscaled rolling means."""
    features = feature_rows(spark, root, channels=CLASSIFICATION_CHANNELS)
    columns = feature_set(CLASSIFICATION_CHANNELS, stage)
    schema = ("model string, scope string, unit_id long, accuracy double, precision double, recall double, "
              "f1 double, cv_auc double, params string")
    if not _has(features, columns):
        return spark.createDataFrame([], schema)
    test = _rows(features, "test", columns, label=None)
    out = None
    for kind in ("logistic", "tree", "forest"):
        result = tune_alarm_model(features, kind, (folds or {}).get(kind), columns)
        scored = ML.alarm_probability(result.model.transform(test))
        best = result.grid[result.best_index]
        report = _alarm_report(scored, kind).withColumns(
            {"cv_auc": F.lit(float(result.mean_auc[result.best_index])),
             "params": F.lit(", ".join(f"{k}={v}" for k, v in sorted(best.items())))}
        )
        out = report if out is None else out.unionByName(report)
    return out


def _linear_sql_parts() -> str:
    x1, x2 = REGRESSION_CHANNELS
    return f"""
WITH f AS ({FEATURES_LONG}),
w AS (SELECT unit_id, split, cycle_time, any_value(rul) AS rul,
             max(norm) FILTER (WHERE channel = '{x1}') AS x1, max(norm) FILTER (WHERE channel = '{x2}') AS x2
      FROM f GROUP BY unit_id, split, cycle_time),
tr AS (SELECT * FROM w WHERE split = 'train' AND x1 IS NOT NULL AND x2 IS NOT NULL),
m AS (SELECT count(*) AS n, var_samp(x1) AS a, var_samp(x2) AS b, covar_samp(x1, x2) AS c,
             covar_samp(x1, rul) AS p, covar_samp(x2, rul) AS q, avg(x1) AS m1, avg(x2) AS m2, avg(rul) AS my FROM tr),
co AS (SELECT n, (p * b - q * c) / (a * b - c * c) AS w1, (q * a - p * c) / (a * b - c * c) AS w2, m1, m2, my FROM m),
model AS (SELECT n, w1, w2, my - w1 * m1 - w2 * m2 AS b0 FROM co),
te AS (SELECT w.unit_id, w.cycle_time, w.rul, model.b0 + model.w1 * w.x1 + model.w2 * w.x2 AS prediction
       FROM w, model WHERE w.split = 'test' AND w.x1 IS NOT NULL AND w.x2 IS NOT NULL)
"""


FIT_LINEAR_RUL_SQL = _linear_sql_parts() + f"""
SELECT 'intercept' AS term, b0 AS coefficient, n AS n_rows FROM model
UNION ALL SELECT '{REG_FEATURES[0]}', w1, n FROM model
UNION ALL SELECT '{REG_FEATURES[1]}', w2, n FROM model
"""

PREDICT_RUL_SQL = _linear_sql_parts() + "SELECT unit_id, cycle_time, rul, prediction FROM te"

PREDICT_RUL_LAST_CYCLE_SQL = _linear_sql_parts() + """
, last_ AS (SELECT unit_id, max(cycle_time) AS last_cycle, arg_max(prediction, cycle_time) AS predicted_rul,
                   arg_max(rul, cycle_time) AS truth_rul FROM te GROUP BY unit_id)
SELECT unit_id, last_cycle, predicted_rul, truth_rul, predicted_rul - truth_rul AS error FROM last_
"""

SWEEP_LINEAR_RUL_SQL = _linear_sql_parts() + """
, e AS (SELECT avg((rul - prediction) * (rul - prediction)) AS mse, var_pop(rul) AS v FROM te WHERE rul IS NOT NULL)
SELECT 0.0::DOUBLE AS reg_param, 0.0::DOUBLE AS elastic_net_param, b0 AS intercept, w1 AS w_sensor12, w2 AS w_sensor7,
       sqrt(e.mse) AS rmse, 1 - e.mse / nullif(e.v, 0) AS r2
FROM model, e
"""


def fold_balance_report(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Units, rows and alarm rows per unit-wise cross-validation fold of the
    train feature rows, to show the folds stay balanced by unit even when one
    unit holds a large share of the rows."""
    features = feature_rows(spark, root, channels=CLASSIFICATION_CHANNELS)
    rows = _rows(features, "train", CLS_FEATURES) if _has(features, CLS_FEATURES) else None
    if rows is None:
        return spark.createDataFrame([], "fold int, n_units long, n_rows long, n_alarm_rows long")
    per_unit = rows.groupBy(UNIT).agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("classification") == 1).alias("_alarm")
    )
    folded = ML.unit_folds(per_unit, k)
    return folded.groupBy(ML.FOLD).agg(
        F.count(F.lit(1)).alias("n_units"), F.sum("_rows").cast("long").alias("n_rows"),
        F.sum("_alarm").cast("long").alias("n_alarm_rows"),
    )
