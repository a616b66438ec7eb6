"""Quality of the stored model outputs against the labelled test readings.

Scores are deduplicated to the latest per (model, unit, cycle), kept where the
unit has a reading of that cycle and a known remaining life, and reduced by
grouped aggregates.  Only the key columns of the readings are read.  Regressors are the rows with a predicted remaining life,
classifiers the rows with an alarm probability.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code
from wearline.operators import metrics as M
from wearline.operators.curation import current_truth, registered_units
from wearline.operators.labels import alarm_zone, judged_lives
from wearline.plans.sql_parts import LABELLED
from wearline.schema import CYCLE, UNIT
from wearline.sources.tables import Tables

MODEL = "model_name"


def latest_scores(model_scores: DataFrame) -> DataFrame:
    """One score per (model, unit, cycle): greatest scored_at, then score_id."""
    key = Window.partitionBy(MODEL, UNIT, CYCLE).orderBy(F.col("scored_at").desc(), F.col("score_id").desc())
    # Rows sharing a score_id are copies; collapse them map-side first.
    unique = model_scores.dropDuplicates(["score_id"])
    return unique.withColumn("_rank", F.row_number().over(key)).where("_rank = 1").drop("_rank")


def scored_test_rows(spark: SparkSession, root: str) -> DataFrame:
    """Latest scores of test readings that have a known rul, with that and the alarm class."""
    t = Tables(spark, root)
    lives = judged_lives(t.cycle_readings, registered_units(t.fleet_units), current_truth(t.rul_truth))
    scores = latest_scores(t.model_scores).join(t.cycle_readings.select(UNIT, CYCLE), [UNIT, CYCLE], "left_semi")
    labelled = scores.join(lives, UNIT).withColumn("rul", (F.col("life") - F.col(CYCLE)).cast("int"))
    return labelled.withColumn("classification", alarm_zone("rul")).drop("life")


def regressor_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_test_rows(spark, root).where(F.col("predicted_rul").isNotNull())
    return rows.select(MODEL, UNIT, CYCLE, F.col("rul").alias("y"), F.col("predicted_rul").alias("p"))


def classifier_rows(spark: SparkSession, root: str) -> DataFrame:
    rows = scored_test_rows(spark, root).where(F.col("alarm_probability").isNotNull())
    return rows.select(
        MODEL,
        UNIT,
        CYCLE,
        F.col("classification").alias("label"),
        F.col("predicted_alarm").alias("pred"),
        F.col("alarm_probability").alias("score"),
        "rul",
    )


SCORED_SQL = f"""
WITH lab AS ({LABELLED}),
s AS (SELECT * EXCLUDE (rn_) FROM (
        SELECT *, row_number() OVER (PARTITION BY model_name, unit_id, cycle_time
                                     ORDER BY scored_at DESC, score_id DESC) AS rn_ FROM model_scores)
      WHERE rn_ = 1),
scored AS (SELECT s.*, lab.rul, lab.classification FROM s
           JOIN lab ON lab.unit_id = s.unit_id AND lab.cycle_time = s.cycle_time
           WHERE lab.split = 'test' AND lab.rul IS NOT NULL),
reg AS (SELECT model_name, unit_id, cycle_time, CAST(rul AS DOUBLE) AS y, predicted_rul AS p
        FROM scored WHERE predicted_rul IS NOT NULL),
cls AS (SELECT model_name, unit_id, cycle_time, classification AS label, predicted_alarm AS pred,
               alarm_probability AS score, rul FROM scored WHERE alarm_probability IS NOT NULL)
"""


def _reg_sql(group: str) -> str:
    return f"""
SELECT {group}, count(*) AS n_rows, avg((y - p) * (y - p)) AS mse, sqrt(avg((y - p) * (y - p))) AS rmse,
       avg(abs(y - p)) AS mae,
       1 - avg((y - p) * (y - p)) / nullif(var_pop(y), 0) AS r2
FROM reg GROUP BY {group}"""


# ------------------------------------------------------------- regression

def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error of each stored remaining-life model over all its scored test readings."""
    return M.regression_metrics(regressor_rows(spark, root), [MODEL])


REGRESSION_METRICS_SQL = SCORED_SQL + _reg_sql("model_name")


def regression_metrics_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Error of each stored remaining-life model for each test unit."""
    return M.regression_metrics(regressor_rows(spark, root), [MODEL, UNIT])


REGRESSION_METRICS_PER_UNIT_SQL = SCORED_SQL + _reg_sql("model_name, unit_id")


def regression_metrics_running_mean(spark: SparkSession, root: str) -> DataFrame:
    """Running unweighted mean of the per-unit metrics in unit order."""
    per_unit = regression_metrics_per_unit(spark, root)
    return M.running_means(per_unit, [MODEL], UNIT, M.REGRESSION_METRICS)


REGRESSION_METRICS_RUNNING_MEAN_SQL = (
    SCORED_SQL
    + f", pu AS ({_reg_sql('model_name, unit_id')})\n"
    + """
SELECT model_name, unit_id, CAST(row_number() OVER w AS INTEGER) AS position,
       avg(mse) OVER w AS mean_mse, avg(rmse) OVER w AS mean_rmse, avg(mae) OVER w AS mean_mae,
       avg(r2) OVER w AS mean_r2
FROM pu WINDOW w AS (PARTITION BY model_name ORDER BY unit_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)


def regression_metrics_median(spark: SparkSession, root: str) -> DataFrame:
    """Exact median over test units of each per-unit metric, per model."""
    return M.medians(regression_metrics_per_unit(spark, root), [MODEL], M.REGRESSION_METRICS)


REGRESSION_METRICS_MEDIAN_SQL = (
    SCORED_SQL
    + f", pu AS ({_reg_sql('model_name, unit_id')})\n"
    + """
SELECT model_name, count(*) AS n_units, median(mse) AS median_mse, median(rmse) AS median_rmse,
       median(mae) AS median_mae, median(r2) AS median_r2
FROM pu GROUP BY model_name
"""
)


def last_cycle_rul_error(spark: SparkSession, root: str) -> DataFrame:
    """Error of each remaining-life model at each test unit's last scored cycle."""
    rows = regressor_rows(spark, root)
    last = rows.groupBy(MODEL, UNIT).agg(F.max_by(F.col("p") - F.col("y"), F.col(CYCLE)).alias("error"))
    return last.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n_units"),
        F.sqrt(F.avg(F.col("error") * F.col("error"))).alias("rmse"),
        F.avg(F.abs("error")).alias("mae"),
        F.avg("error").alias("mean_error"),
    )


LAST_CYCLE_RUL_ERROR_SQL = (
    SCORED_SQL
    + """
, last_ AS (SELECT model_name, unit_id, arg_max(p - y, cycle_time) AS error FROM reg GROUP BY model_name, unit_id)
SELECT model_name, count(*) AS n_units, sqrt(avg(error * error)) AS rmse, avg(abs(error)) AS mae,
       avg(error) AS mean_error
FROM last_ GROUP BY model_name
"""
)


# --------------------------------------------------------- classification

def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    """Exact ROC AUC of each stored alarm classifier."""
    return M.exact_auc(classifier_rows(spark, root), [MODEL])


def _auc_sql(group: str) -> str:
    return f"""
, ps AS (SELECT {group}, score, count(*) FILTER (WHERE label = 1) AS pos,
                count(*) FILTER (WHERE label <> 1) AS neg FROM cls GROUP BY {group}, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY {group} ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps)
SELECT {group}, CAST(sum(pos) AS BIGINT) AS n_pos, CAST(sum(neg) AS BIGINT) AS n_neg,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
FROM cum GROUP BY {group}"""


ROC_AUC_SQL = SCORED_SQL.rstrip() + _auc_sql("model_name")


def roc_auc_binned(spark: SparkSession, root: str, num_bins: int = 1000) -> DataFrame:
    """ROC AUC of each alarm classifier as MLlib's binary evaluator reports
    it with its default of at most 1,000 score bins."""
    rows = classifier_rows(spark, root).select(
        MODEL, F.col("label").cast("double").alias("label"), F.col("score").cast("double").alias("score")
    ).cache()
    counts = rows.groupBy(MODEL).agg(F.count_if(F.col("label") == 1).alias("n_pos"), F.count_if(F.col("label") != 1).alias("n_neg"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label", numBins=num_bins)
    results = []
    for r in counts.collect():
        auc = None
        if r["n_pos"] > 0 and r["n_neg"] > 0:
            auc = float(evaluator.evaluate(rows.where(F.col(MODEL) == r[MODEL])))
        results.append((r[MODEL], int(r["n_pos"]), int(r["n_neg"]), auc))
    rows.unpersist()
    return spark.createDataFrame(results, f"{MODEL} string, n_pos long, n_neg long, auc double")


def _cls_counts_sql(group: str) -> str:
    return f"""
, cc AS (SELECT {group}, count(*) AS n_rows,
                count(*) FILTER (WHERE label = 0 AND pred = 0) AS n00, count(*) FILTER (WHERE label = 0 AND pred = 1) AS n01,
                count(*) FILTER (WHERE label = 1 AND pred = 0) AS n10, count(*) FILTER (WHERE label = 1 AND pred = 1) AS n11,
                max(CASE WHEN label = 0 OR pred = 0 THEN 1 ELSE 0 END) AS has0,
                max(CASE WHEN label = 1 OR pred = 1 THEN 1 ELSE 0 END) AS has1
         FROM cls GROUP BY {group}),
cm AS (SELECT *, (has0 * coalesce(n00 / nullif(n00 + n10, 0), 0) + has1 * coalesce(n11 / nullif(n01 + n11, 0), 0))
                 / (has0 + has1) AS p_,
                 (has0 * coalesce(n00 / nullif(n00 + n01, 0), 0) + has1 * coalesce(n11 / nullif(n10 + n11, 0), 0))
                 / (has0 + has1) AS r_,
                 (n00 + n11) / n_rows AS acc_
       FROM cc),
cmf AS (SELECT *, coalesce(2 * p_ * r_ / nullif(p_ + r_, 0), 0) AS f_ FROM cm)
"""


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier and test unit: counts by true and predicted class over
    the present classes, zero cells included."""
    group = [MODEL, UNIT]
    return M.confusion_cells(M.confusion_counts(classifier_rows(spark, root), group), group)


CONFUSION_MATRIX_SQL = (
    SCORED_SQL.rstrip()
    + _cls_counts_sql("model_name, unit_id")
    + """
, cells AS (SELECT * FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) t(true_class, predicted_class))
SELECT model_name, unit_id, true_class, predicted_class,
       CASE WHEN true_class = 0 AND predicted_class = 0 THEN n00 WHEN true_class = 0 THEN n01
            WHEN predicted_class = 0 THEN n10 ELSE n11 END AS n
FROM cc CROSS JOIN cells
WHERE (CASE true_class WHEN 0 THEN has0 ELSE has1 END) = 1
  AND (CASE predicted_class WHEN 0 THEN has0 ELSE has1 END) = 1
"""
)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy and macro and micro precision, recall and F1 of each classifier."""
    return M.classification_metrics(M.confusion_counts(classifier_rows(spark, root), [MODEL]), [MODEL])


CLASSIFICATION_METRICS_SQL = (
    SCORED_SQL.rstrip()
    + _cls_counts_sql("model_name")
    + """
SELECT model_name, n_rows, acc_ AS accuracy, p_ AS precision_macro, r_ AS recall_macro, f_ AS f1_macro,
       acc_ AS micro_precision, acc_ AS micro_recall, acc_ AS micro_f1
FROM cmf
"""
)


def classification_report_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier and test unit: accuracy and macro metrics, rounded to 3 decimals."""
    group = [MODEL, UNIT]
    per_unit = M.classification_metrics(M.confusion_counts(classifier_rows(spark, root), group), group)
    return M.rounded_report(per_unit, group)


CLASSIFICATION_REPORT_PER_UNIT_SQL = (
    SCORED_SQL.rstrip()
    + _cls_counts_sql("model_name, unit_id")
    + """
SELECT model_name, unit_id, round_even(acc_, 3) AS accuracy, round_even(p_, 3) AS precision,
       round_even(r_, 3) AS recall, round_even(f_, 3) AS f1
FROM cmf
"""
)


def classification_fleet_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per classifier: unweighted mean over test units of the rounded per-unit metrics."""
    report = classification_report_per_unit(spark, root)
    return report.groupBy(MODEL).agg(
        F.count(F.lit(1)).alias("n_units"),
        *[F.avg(m).alias(f"mean_{m}") for m in M.CLASSIFICATION_REPORT],
    )


CLASSIFICATION_FLEET_SUMMARY_SQL = f"""
WITH r AS ({CLASSIFICATION_REPORT_PER_UNIT_SQL})
SELECT model_name, count(*) AS n_units, avg(accuracy) AS mean_accuracy, avg(precision) AS mean_precision,
       avg(recall) AS mean_recall, avg(f1) AS mean_f1
FROM r GROUP BY model_name
"""


def model_quality_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Per model and fleet: error for regressors, accuracy and AUC for classifiers."""
    units = Tables(spark, root).fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet"))
    group = [MODEL, "fleet"]
    reg = M.regression_metrics(regressor_rows(spark, root).join(units, UNIT, "left"), group).select(
        *group, "n_rows", "rmse", "mae", F.lit(None).cast("double").alias("accuracy"), F.lit(None).cast("double").alias("auc")
    )
    cls_rows = classifier_rows(spark, root).join(units, UNIT, "left")
    acc = M.confusion_counts(cls_rows, group).select(*group, "n_rows", ((F.col("n00") + F.col("n11")) / F.col("n_rows")).alias("accuracy"))
    auc = M.exact_auc(cls_rows, group).select(*group, "auc")
    cls = acc.join(auc, [acc[c].eqNullSafe(auc[c]) for c in group], "left").select(
        *[acc[c] for c in group], "n_rows", F.lit(None).cast("double").alias("rmse"),
        F.lit(None).cast("double").alias("mae"), "accuracy", "auc"
    )
    return reg.unionByName(cls)


MODEL_QUALITY_BY_FLEET_SQL = (
    SCORED_SQL.replace(
        "cls AS (SELECT model_name,",
        "cls AS (SELECT upper(trim(u.fleet_code)) AS fleet, model_name,",
    )
    .replace(
        "FROM scored WHERE alarm_probability IS NOT NULL)",
        "FROM scored LEFT JOIN fleet_units u USING (unit_id) WHERE alarm_probability IS NOT NULL)",
    )
    .replace(
        "reg AS (SELECT model_name,",
        "reg AS (SELECT upper(trim(u.fleet_code)) AS fleet, model_name,",
    )
    .replace(
        "FROM scored WHERE predicted_rul IS NOT NULL)",
        "FROM scored LEFT JOIN fleet_units u USING (unit_id) WHERE predicted_rul IS NOT NULL)",
    )
    .rstrip()
    + """
, ps AS (SELECT model_name, fleet, score, count(*) FILTER (WHERE label = 1) AS pos,
                count(*) FILTER (WHERE label <> 1) AS neg FROM cls GROUP BY model_name, fleet, score),
cum AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY model_name, fleet ORDER BY score
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below FROM ps),
auc_ AS (SELECT model_name, fleet,
                CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * (below + neg / 2.0)) / (sum(pos) * sum(neg)) END AS auc
         FROM cum GROUP BY model_name, fleet),
acc_ AS (SELECT model_name, fleet, count(*) AS n_rows, avg(CASE WHEN label = pred THEN 1.0 ELSE 0.0 END) AS accuracy
         FROM cls GROUP BY model_name, fleet)
SELECT model_name, fleet, count(*) AS n_rows, sqrt(avg((y - p) * (y - p))) AS rmse, avg(abs(y - p)) AS mae,
       CAST(NULL AS DOUBLE) AS accuracy, CAST(NULL AS DOUBLE) AS auc
FROM reg GROUP BY model_name, fleet
UNION ALL
SELECT a.model_name, a.fleet, a.n_rows, CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), a.accuracy, u.auc
FROM acc_ a LEFT JOIN auc_ u ON u.model_name = a.model_name AND u.fleet IS NOT DISTINCT FROM a.fleet
"""
)


def rul_error_by_horizon(spark: SparkSession, root: str, width: int = 30) -> DataFrame:
    """Error of each stored remaining-life model by true remaining life, in
    buckets of ``width`` cycles (0-29, 30-59, ...): how accuracy changes as
    failure approaches."""
    rows = regressor_rows(spark, root)
    bucket = F.floor(F.col("y") / F.lit(width)).cast("int")
    err = F.col("p") - F.col("y")
    out = rows.groupBy(MODEL, bucket.alias("horizon")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(err).alias("mean_error"),
    )
    return out.select(
        MODEL,
        "horizon",
        (F.col("horizon") * width).alias("rul_from"),
        ((F.col("horizon") + 1) * width - 1).alias("rul_to"),
        "n_rows",
        "rmse",
        "mae",
        "mean_error",
    )


RUL_ERROR_BY_HORIZON_SQL = (
    SCORED_SQL
    + """
, h AS (SELECT model_name, CAST(floor(y / 30) AS INTEGER) AS horizon, p - y AS e FROM reg)
SELECT model_name, horizon, horizon * 30 AS rul_from, (horizon + 1) * 30 - 1 AS rul_to, count(*) AS n_rows,
       sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae, avg(e) AS mean_error
FROM h GROUP BY model_name, horizon
"""
)


# ------------------------------------------------------------ alarm behaviour

def alarm_lead_time(spark: SparkSession, root: str) -> DataFrame:
    """How early each alarm classifier warns about each test unit.

    ``lead_cycles`` are left at the first alarm; over 30 means a false alarm.
    ``delay_cycles`` pass between the start of the alarm zone and the first alarm in it."""
    cycle, alarm, in_zone = F.col(CYCLE), F.col("pred") == 1, F.col("label") == 1
    firsts = classifier_rows(spark, root).groupBy(MODEL, UNIT).agg(
        F.min(F.when(alarm, cycle)).alias("first_alarm_cycle"),
        F.min_by("rul", F.when(alarm, cycle)).alias("lead_cycles"),
        F.min(F.when(in_zone, cycle)).alias("zone_start_cycle"),
        F.min(F.when(in_zone & alarm, cycle)).alias("_caught"),
    )
    return firsts.withColumn("delay_cycles", F.col("_caught") - F.col("zone_start_cycle")).drop("_caught")


ALARM_LEAD_TIME_SQL = SCORED_SQL + """
SELECT model_name, unit_id, min(cycle_time) FILTER (WHERE pred = 1) AS first_alarm_cycle,
       arg_min(rul, cycle_time) FILTER (WHERE pred = 1) AS lead_cycles,
       min(cycle_time) FILTER (WHERE label = 1) AS zone_start_cycle,
       min(cycle_time) FILTER (WHERE label = 1 AND pred = 1) - min(cycle_time) FILTER (WHERE label = 1) AS delay_cycles
FROM cls GROUP BY model_name, unit_id
"""


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    """Alarms, true and false positive rate and precision of each alarm classifier at every
    probability it has given, to choose the one from which it should raise an alarm."""
    return M.roc_points(classifier_rows(spark, root), [MODEL])


ROC_CURVE_SQL = SCORED_SQL + """
, ps AS (SELECT model_name, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
         FROM cls GROUP BY model_name, score),
c AS (SELECT model_name, score, sum(pos) OVER w AS pos, sum(neg) OVER w AS neg,
             sum(pos) OVER m AS all_pos, sum(neg) OVER m AS all_neg
      FROM ps WINDOW w AS (PARTITION BY model_name ORDER BY score DESC), m AS (PARTITION BY model_name))
SELECT model_name, score AS threshold, CAST(pos + neg AS BIGINT) AS n_alarms, pos / nullif(all_pos, 0) AS tpr,
       neg / nullif(all_neg, 0) AS fpr, pos / (pos + neg) AS precision
FROM c
"""
