"""Profiles of a table: shape, column statistics, missing values, histograms.

Each profile is one aggregate over the table (a wide ``agg`` turned into
rows with ``inline``), so a profile of any number of columns reads the
data once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.columns import present


def _is_floating(df: DataFrame, c: str) -> bool:
    return isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of each
    column over its present values (NULL and NaN left out)."""
    aggs = []
    for c in columns:
        v = present(F.col(c).cast("double"))
        aggs += [
            F.count(v).alias(f"n__{c}"),
            F.avg(v).alias(f"mean__{c}"),
            F.stddev_samp(v).alias(f"sd__{c}"),
            F.min(v).alias(f"min__{c}"),
            F.max(v).alias(f"max__{c}"),
        ]
    wide = df.agg(*aggs)
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n__{c}").alias("n"),
                F.col(f"mean__{c}").alias("mean"),
                F.when(F.col(f"n__{c}") >= 2, F.col(f"sd__{c}")).alias("stddev"),
                F.col(f"min__{c}").alias("min"),
                F.col(f"max__{c}").alias("max"),
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(entries))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: rows whose value is NULL or, for floating columns, NaN;
    and the table's row count."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for c in df.columns:
        miss = F.col(c).isNull()
        if _is_floating(df, c):
            miss = miss | F.isnan(F.col(c))
        aggs.append(F.count_if(miss).alias(f"m__{c}"))
    wide = df.agg(*aggs)
    entries = F.array(
        *[F.struct(F.lit(c).alias("column_name"), F.col(f"m__{c}").alias("n_missing")) for c in df.columns]
    )
    return wide.select(F.inline(entries), F.col("__rows").alias("n_rows"))


def equal_width_histogram(values: DataFrame, value: str, bins: int = 20, count_name: str = "n") -> DataFrame:
    """``bins`` equal-width bins over ``[min, max]``, empty bins included.

    Bin ``i`` holds ``lo + i*w <= x < lo + (i+1)*w``; the last bin also
    holds the maximum.  A zero range is widened by 0.5 on each side.  The
    two bounds are the only values brought to the driver.
    """
    spark: SparkSession = values.sparkSession
    x = F.col(value).cast("double")
    bounds = values.agg(F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    schema = f"bin int, lower double, upper double, {count_name} long"
    if bounds is None or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = float(bounds["lo"]), float(bounds["hi"])
    if hi == lo:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    guess = F.floor((x - F.lit(lo)) / F.lit(width)).cast("int")
    # Correct the division's rounding against the stated bin edges.
    fixed = (
        F.when(x < F.lit(lo) + guess * F.lit(width), guess - 1)
        .when(x >= F.lit(lo) + (guess + 1) * F.lit(width), guess + 1)
        .otherwise(guess)
    )
    binned = values.where(x.isNotNull()).select(F.least(F.greatest(fixed, F.lit(0)), F.lit(bins - 1)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias(count_name))
    grid = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (
        grid.join(counts, "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
            (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
            F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name),
        )
    )
