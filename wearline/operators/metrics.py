"""Quality metrics of predictions, as grouped aggregates.

Every metric takes a table of predictions (not a model), groups it by any
key (model, unit, fleet ...) and is computed with partial aggregation, so
a group of any size is summed by many tasks.  Order-dependent metrics
(exact AUC, running means, medians) use ``ordered_positions`` instead of
a per-group sort in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.columns import ratio_or_zero, safe_ratio
from wearline.operators.ordering import exact_median, ordered_positions

REGRESSION_METRICS = ["mse", "rmse", "mae", "r2"]
CLASSIFICATION_REPORT = ["accuracy", "precision", "recall", "f1"]


def regression_metrics(df: DataFrame, group_cols: list[str], y: str = "y", p: str = "p") -> DataFrame:
    """``n_rows, mse, rmse, mae, r2`` per group; r2 is NULL when the
    population variance of y is 0."""
    err = F.col(y).cast("double") - F.col(p).cast("double")
    out = df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.var_pop(F.col(y).cast("double")).alias("_var"),
    )
    return out.select(
        *group_cols,
        "n_rows",
        "mse",
        F.sqrt("mse").alias("rmse"),
        "mae",
        (F.lit(1.0) - safe_ratio(F.col("mse"), F.col("_var"))).alias("r2"),
    )


def confusion_counts(df: DataFrame, group_cols: list[str], label: str = "label", pred: str = "pred") -> DataFrame:
    """Per group: the four cell counts of a binary confusion matrix and
    which classes are present (seen as a label or a prediction)."""
    y, p = F.col(label), F.col(pred)
    return df.groupBy(*group_cols).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if((y == 0) & (p == 0)).alias("n00"),
        F.count_if((y == 0) & (p == 1)).alias("n01"),
        F.count_if((y == 1) & (p == 0)).alias("n10"),
        F.count_if((y == 1) & (p == 1)).alias("n11"),
        F.max(F.when((y == 0) | (p == 0), 1).otherwise(0)).alias("has0"),
        F.max(F.when((y == 1) | (p == 1), 1).otherwise(0)).alias("has1"),
    )


def confusion_cells(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """One row per group, true class and predicted class over the present
    classes (1x1 or 2x2), zero cells included."""
    cells = []
    for t in (0, 1):
        for q in (0, 1):
            cells.append(
                F.struct(
                    F.lit(t).alias("true_class"),
                    F.lit(q).alias("predicted_class"),
                    F.col(f"n{t}{q}").alias("n"),
                    ((F.col(f"has{t}") == 1) & (F.col(f"has{q}") == 1)).alias("_present"),
                )
            )
    return (
        counts.select(*group_cols, F.inline(F.array(*cells)))
        .where("_present")
        .select(*group_cols, "true_class", "predicted_class", F.col("n").cast("long"))
    )


def classification_metrics(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Accuracy and macro precision, recall and F1 over the present classes
    of each group of ``confusion_counts``; micro metrics equal accuracy.

    Per present class, precision and recall count 0 when their denominator
    is 0; F1 is the harmonic mean of the macro precision and recall (0 when
    both are 0), not the mean of per-class F1.
    """
    n00, n01, n10, n11 = (F.col(c) for c in ("n00", "n01", "n10", "n11"))
    has0, has1 = F.col("has0"), F.col("has1")
    classes = has0 + has1
    prec = (has0 * ratio_or_zero(n00, n00 + n10) + has1 * ratio_or_zero(n11, n01 + n11)) / classes
    rec = (has0 * ratio_or_zero(n00, n00 + n01) + has1 * ratio_or_zero(n11, n10 + n11)) / classes
    acc = (n00 + n11) / F.col("n_rows")
    out = counts.select(
        *group_cols, "n_rows", acc.alias("accuracy"), prec.alias("precision_macro"), rec.alias("recall_macro")
    )
    f1 = ratio_or_zero(2 * F.col("precision_macro") * F.col("recall_macro"), F.col("precision_macro") + F.col("recall_macro"))
    return out.select(
        *group_cols,
        "n_rows",
        "accuracy",
        "precision_macro",
        "recall_macro",
        f1.alias("f1_macro"),
        F.col("accuracy").alias("micro_precision"),
        F.col("accuracy").alias("micro_recall"),
        F.col("accuracy").alias("micro_f1"),
    )


def rounded_report(metrics: DataFrame, group_cols: list[str], digits: int = 3) -> DataFrame:
    """Accuracy and the macro metrics rounded half to even."""
    return metrics.select(
        *group_cols,
        F.bround("accuracy", digits).alias("accuracy"),
        F.bround("precision_macro", digits).alias("precision"),
        F.bround("recall_macro", digits).alias("recall"),
        F.bround("f1_macro", digits).alias("f1"),
    )


def exact_auc(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """Exact ROC AUC per group: the share of (positive, negative) pairs in
    which the positive scores higher, ties counting one half.

    Rows collapse to one row per (group, distinct score); negatives below
    each score come from a distributed running sum, so no group is sorted
    in one task.  NULL when a group lacks positives or negatives.
    """
    y = F.col(label)
    per_score = df.groupBy(*group_cols, score).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )
    ranked = ordered_positions(per_score, [score], group_cols, running=["neg"])
    below = F.col("neg__sum") - F.col("neg")
    return ranked.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"),
        F.sum("neg").alias("n_neg"),
        F.sum(F.col("pos").cast("double") * (below + F.col("neg") / 2.0)).alias("_wins"),
    ).select(
        *group_cols,
        F.col("n_pos").cast("long"),
        F.col("n_neg").cast("long"),
        won_share(F.col("_wins"), F.col("n_pos"), F.col("n_neg")).alias("auc"),
    )


def roc_points(df: DataFrame, group_cols: list[str], label: str = "label", score: str = "score") -> DataFrame:
    """One row per group and distinct score: how many rows score at least as high
    (``n_alarms``), and the ``tpr``, ``fpr`` and ``precision`` of raising an alarm for them.

    A rate is NULL when the group has no row of its class.  Counts add up from the
    highest score down by a distributed running sum.
    """
    y = F.col(label)
    per_score = df.groupBy(*group_cols, F.col(score).alias("threshold")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y != 1).alias("neg")
    )
    ranked = ordered_positions(per_score.withColumn("_down", -F.col("threshold")), ["_down"], group_cols, running=["pos", "neg"])
    totals = per_score.groupBy(*group_cols).agg(F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"))
    n_alarms = F.col("pos__sum") + F.col("neg__sum")
    return ranked.join(totals, group_cols).select(
        *group_cols,
        "threshold",
        n_alarms.cast("long").alias("n_alarms"),
        safe_ratio(F.col("pos__sum"), F.col("_pos")).alias("tpr"),
        safe_ratio(F.col("neg__sum"), F.col("_neg")).alias("fpr"),
        safe_ratio(F.col("pos__sum"), n_alarms).alias("precision"),
    )


def won_share(wins: Column, n_pos: Column, n_neg: Column) -> Column:
    """The share of all pairs that were won; the number of pairs may pass a long."""
    return F.when((n_pos > 0) & (n_neg > 0), wins / n_pos.cast("double") / n_neg.cast("double"))


def running_means(per_unit: DataFrame, group_cols: list[str], order_col: str, metrics: list[str]) -> DataFrame:
    """Position of each row in its group by ``order_col`` and the unweighted
    mean of each metric over positions 1..position, NULLs left out."""
    ranked = ordered_positions(per_unit, [order_col], group_cols, running=metrics)
    means = [
        F.when(F.col(f"{m}__count") > 0, F.col(f"{m}__sum") / F.col(f"{m}__count")).alias(f"mean_{m}") for m in metrics
    ]
    return ranked.select(*group_cols, order_col, F.col("position").cast("int"), *means)


def medians(per_unit: DataFrame, group_cols: list[str], metrics: list[str], count_name: str = "n_units") -> DataFrame:
    """Exact median of each metric per group, with the group's row count."""
    if not group_cols:
        keyed = per_unit.withColumn("_all", F.lit(0))
        return medians(keyed, ["_all"], metrics, count_name).drop("_all")
    entries = F.array(*[F.struct(F.lit(m).alias("_metric"), F.col(m).cast("double").alias("_value")) for m in metrics])
    long = per_unit.select(*group_cols, F.inline(entries))
    med = exact_median(long, "_value", group_cols + ["_metric"])
    wide = med.groupBy(*group_cols).pivot("_metric", metrics).agg(F.first("median"))
    sizes = per_unit.groupBy(*group_cols).agg(F.count(F.lit(1)).alias(count_name))
    return sizes.join(wide, group_cols, "left").select(
        *group_cols, count_name, *[F.col(m).alias(f"median_{m}") for m in metrics]
    )
