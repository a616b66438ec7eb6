"""MLlib models of remaining life and of the alarm zone.

A model is a ``Pipeline`` whose first stage assembles the feature vector,
so training and scoring can never disagree on the features or their
order.  Cross-validation folds are drawn by unit: every reading of a unit
falls in one fold, so overlapping rolling windows of one machine never sit
on both sides of a split.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import nan
from multiprocessing.pool import ThreadPool
from statistics import fmean, pstdev
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.schema import UNIT

FEATURES = "features"
FOLD = "fold"
SEED = 42


def assembler(columns: list[str], handle_invalid: str = "error") -> VectorAssembler:
    return VectorAssembler(inputCols=list(columns), outputCol=FEATURES, handleInvalid=handle_invalid)


def is_complete(columns: list[str]) -> Column:
    """Whether every column is present."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))
    return cond


def complete_rows(df: DataFrame, columns: list[str], label: str | None = None) -> DataFrame:
    """Rows where every feature (and the label, if given) is present."""
    return df.where(is_complete(columns + ([label] if label else [])))


# ------------------------------------------------------------ regression

def linear_pipeline(columns: list[str], label: str = "rul", reg_param: float = 0.0, elastic_net: float = 0.0,
                    max_iter: int = 100) -> Pipeline:
    lr = LinearRegression(
        featuresCol=FEATURES, labelCol=label, maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net
    )
    return Pipeline(stages=[assembler(columns), lr])


def tree_regressor_pipeline(columns: list[str], label: str = "rul", max_depth: int = 5, max_bins: int = 32) -> Pipeline:
    tree = DecisionTreeRegressor(featuresCol=FEATURES, labelCol=label, maxDepth=max_depth, maxBins=max_bins, seed=SEED)
    return Pipeline(stages=[assembler(columns), tree])


def linear_is_identified(df: DataFrame, columns: list[str], tol: float = 1e-9) -> bool:
    """Whether least squares on these columns has a unique minimiser: the
    sample covariance matrix of the features must be non-singular.  Checked
    with one aggregate; the bounded matrix is inspected on the driver."""
    import numpy as np

    k = len(columns)
    if k == 0:
        return True
    aggs = [F.count(F.lit(1)).alias("n")]
    for i in range(k):
        for j in range(i, k):
            aggs.append(F.covar_samp(columns[i], columns[j]).alias(f"c{i}_{j}"))
    row = df.agg(*aggs).first()
    if row is None or row["n"] is None or row["n"] <= k:
        return False
    cov = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            v = row[f"c{i}_{j}"]
            cov[i, j] = cov[j, i] = 0.0 if v is None else v
    scale = np.sqrt(np.clip(np.diag(cov), 0, None))
    if np.any(scale == 0):
        return False
    corr = cov / np.outer(scale, scale)
    return bool(abs(np.linalg.det(corr)) > tol)


def linear_terms(model: PipelineModel, columns: list[str]) -> list[tuple[str, float]]:
    """``(term, coefficient)`` pairs: the intercept, then each feature."""
    lr = model.stages[-1]
    return [("intercept", float(lr.intercept))] + [(c, float(w)) for c, w in zip(columns, lr.coefficients)]


# ----------------------------------------------------------- kept models

def save_model(model: PipelineModel, folder: str) -> None:
    """Keep a fitted pipeline, its feature list included, in ``folder``, beside earlier ones."""
    spark = SparkSession.active()
    path = f"{folder}/{uuid4().hex}"
    model.save(path)
    # a model counts once it is listed, so one that was cut short is never loaded
    entry = spark.range(1).select(F.lit(path).alias("path"), F.current_timestamp().alias("saved_at"))
    entry.write.mode("append").parquet(f"{folder}/saved")


def load_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The pipeline that ``save_model`` kept last in ``folder``, None without one."""
    try:
        saved = spark.read.parquet(f"{folder}/saved")
    except AnalysisException:
        return None
    return PipelineModel.load(saved.agg(F.max_by("path", "saved_at")).first()[0])


# -------------------------------------------------------- classification

def logistic_estimator(label: str = "label", max_iter: int = 10) -> LogisticRegression:
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, maxIter=max_iter, family="binomial")


def tree_classifier_estimator(label: str = "label") -> DecisionTreeClassifier:
    return DecisionTreeClassifier(featuresCol=FEATURES, labelCol=label, seed=SEED)


def forest_estimator(label: str = "label") -> RandomForestClassifier:
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, seed=SEED)


def auc_evaluator(label: str = "label") -> BinaryClassificationEvaluator:
    """Area under ROC on the predicted probability of the alarm class."""
    return BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol=label, metricName="areaUnderROC")


def row_folds(df: DataFrame, k: int, seed: int = SEED, keys: tuple[str, ...] = (UNIT, "cycle_time")) -> DataFrame:
    """Rows dealt into ``k`` folds by a seeded hash of their key, so readings
    of one unit can land on both sides of a split (leaky for overlapping
    rolling windows; kept for comparison with unit-wise folds)."""
    return df.withColumn(FOLD, F.pmod(F.xxhash64(*[F.col(c) for c in keys], F.lit(seed)), F.lit(k)).cast("int"))


def unit_folds(df: DataFrame, k: int, seed: int = SEED, unit: str = UNIT) -> DataFrame:
    """Rows dealt into ``k`` folds by a seeded hash of their unit.  A unit's fold
    depends on nothing but the unit, so it is the same in any amount of data."""
    return row_folds(df, k, seed, (unit,))


@dataclass
class TuningResult:
    """A cross-validated grid: the refitted best model and every grid
    point's mean and spread of fold AUC."""

    model: PipelineModel
    grid: list[dict]
    mean_auc: list[float]
    std_auc: list[float]
    best_index: int
    n_folds: int


def cross_validate(
    rows: DataFrame,
    columns: list[str],
    estimator,
    grid: list[dict],
    k: int,
    label: str = "label",
    seed: int = SEED,
    parallelism: int = 4,
    fold_by: str = "unit",
) -> TuningResult:
    """Mean k-fold AUC of each grid point, folds drawn by unit (or by row
    with ``fold_by="row"``), and the best point refitted on all rows.

    A fold counts when both it and the rest hold both classes; ``n_folds`` of the
    result says how many did.  Without any, the AUC is NaN and the first grid
    point is refitted.
    """
    folded = unit_folds(rows, k, seed) if fold_by == "unit" else row_folds(rows, k, seed)
    data = assembler(columns).transform(folded).select(FEATURES, F.col(label).cast("double").alias(label), FOLD)
    data = data.persist()
    sizes = {r[FOLD]: (r["pos"], r["neg"]) for r in data.groupBy(FOLD).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg")).collect()}
    totals = [sum(size[i] for size in sizes.values()) for i in (0, 1)]
    folds = [fold for fold, size in sorted(sizes.items()) if all(0 < own < total for own, total in zip(size, totals))]
    maps = [{estimator.getParam(name): value for name, value in point.items()} for point in grid]

    def fold_auc(task: tuple[int, int]) -> float:
        fold, point = task
        model = estimator.fit(data.where(F.col(FOLD) != fold), maps[point])
        return auc_evaluator(label).evaluate(model.transform(data.where(F.col(FOLD) == fold)))

    tasks = [(fold, point) for point in range(len(grid)) for fold in folds]
    with ThreadPool(parallelism) as pool:
        scores = pool.map(fold_auc, tasks)
    by_point = [[auc for (_, at), auc in zip(tasks, scores) if at == point] for point in range(len(grid))]
    means = [fmean(aucs) if aucs else nan for aucs in by_point]
    best = max(range(len(grid)), key=lambda i: means[i]) if folds else 0
    model = PipelineModel(stages=[assembler(columns), estimator.fit(data, maps[best])])
    data.unpersist()
    return TuningResult(model, list(grid), means, [pstdev(aucs) if aucs else nan for aucs in by_point], best, len(folds))


def alarm_probability(scored: DataFrame) -> DataFrame:
    """Scored rows with ``alarm_probability`` (class-1 probability) and
    ``predicted_alarm``; vectors dropped."""
    return scored.withColumn("alarm_probability", vector_to_array("probability")[1]).withColumn(
        "predicted_alarm", F.col("prediction").cast("int")
    ).drop(FEATURES, "rawPrediction", "probability", "prediction")
