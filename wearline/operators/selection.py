"""Channel selection: flat-channel pruning and correlation with remaining life.

Variances of all channels of all splits come from one grouped aggregate,
so the pruning decision costs one pass over the data and returns a
bounded list of names to the driver.  Correlations are aggregated on the
executors too, from per-partition Gram matrices that are summed as vectors.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.columns import present
from wearline.schema import VARIANCE_THRESHOLD


def channel_variances(df: DataFrame, channels: list[str], group: str = "split") -> DataFrame:
    """Long table ``(group, channel, variance, n_values)``: sample variance of
    each channel's present values, NULL with fewer than two."""
    aggs = []
    for c in channels:
        v = present(c)
        aggs += [F.var_samp(v).alias(f"var__{c}"), F.count(v).alias(f"n__{c}")]
    wide = df.groupBy(group).agg(*aggs)
    entries = F.array(
        *[
            F.struct(F.lit(c).alias("channel"), F.col(f"var__{c}").alias("variance"), F.col(f"n__{c}").alias("n_values"))
            for c in channels
        ]
    )
    long = wide.select(group, F.inline(entries))
    return long.withColumn(
        "variance", F.when(F.col("n_values") >= 2, F.col("variance")).cast("double")
    )


def low_variance(variances: DataFrame, threshold: float = VARIANCE_THRESHOLD) -> DataFrame:
    """Rows of ``channel_variances`` whose variance is at most the threshold or undefined."""
    return variances.where(F.col("variance").isNull() | (F.col("variance") <= threshold))


def channels_to_keep(
    df: DataFrame, channels: list[str], threshold: float = VARIANCE_THRESHOLD, group: str = "split"
) -> tuple[list[str], DataFrame]:
    """Channels that are not flat in any group, in the given order, and the
    report of dropped ``(group, channel, variance)`` with every group's variance.

    A channel flat in one split is dropped from all, so every split keeps
    one schema.  This is the one eager step of the feature chain: it
    collects at most ``len(channels) * groups`` numbers.
    """
    rows = channel_variances(df, channels, group).select(group, "channel", "variance").collect()
    flat = {r["channel"] for r in rows if r["variance"] is None or r["variance"] <= threshold}
    schema = T.StructType(
        [df.schema[group], T.StructField("channel", T.StringType()), T.StructField("variance", T.DoubleType())]
    )
    report = df.sparkSession.createDataFrame([tuple(r) for r in rows if r["channel"] in flat], schema)
    return [c for c in channels if c not in flat], report


def drop_low_variance(
    df: DataFrame, channels: list[str], threshold: float = VARIANCE_THRESHOLD
) -> tuple[DataFrame, list[str]]:
    """Drop the channels that are flat in this table alone (the single-table
    form of the pruning); returns the table and the dropped names."""
    keyed = df.withColumn("_all", F.lit("all"))
    kept, _ = channels_to_keep(keyed, channels, threshold, group="_all")
    dropped = [c for c in channels if c not in kept]
    return df.drop(*dropped), dropped


def target_correlations(
    df: DataFrame, target: str, variables: list[str], group: str = "split", shifts: dict | None = None
) -> DataFrame:
    """``(group, variable, corr, rank)``: Pearson correlation of each variable
    with the target over rows where both are present; ``rank`` orders
    ascending, ties by name, NULL correlations unranked.

    It is the target's row of ``correlation_matrix``, and the rows are read once, however
    often the result is used."""
    if not variables:
        schema = f"{group} string, variable string, corr double, rank int"
        return df.sparkSession.createDataFrame([], schema)
    matrix = correlation_matrix(df, [target, *(v for v in variables if v != target)], group, shifts, n_rows=1)
    long = matrix.where(F.col("var_b").isin(variables)).select(group, F.col("var_b").alias("variable"), "corr")
    ranked = long.where(F.col("corr").isNotNull()).withColumn(
        "rank", F.row_number().over(Window.partitionBy(group).orderBy("corr", "variable")).cast("int")
    )
    unranked = long.where(F.col("corr").isNull()).withColumn("rank", F.lit(None).cast("int"))
    return ranked.unionByName(unranked)


def top_correlated(correlations: DataFrame, k: int = 5, group: str = "split") -> DataFrame:
    """The ``k`` highest and ``k`` lowest correlations per group, ties by name."""
    ranked = correlations.where(F.col("corr").isNotNull())
    high = ranked.withColumn(
        "position", F.row_number().over(Window.partitionBy(group).orderBy(F.col("corr").desc(), "variable"))
    ).withColumn("direction", F.lit("highest"))
    low = ranked.withColumn(
        "position", F.row_number().over(Window.partitionBy(group).orderBy(F.col("corr").asc(), "variable"))
    ).withColumn("direction", F.lit("lowest"))
    both = high.unionByName(low).where(F.col("position") <= k)
    return both.select(group, "direction", F.col("position").cast("int"), "variable", "corr")


def _gram_partials(group: str, variables: list[str], shifts: dict, n_rows: int):
    """Per partition and group: the Gram matrix of ``[x, x^2, 1{x present}]``
    with x shifted by its group mean and missing values set to 0, with rows for
    the first ``n_rows`` variables."""
    def run(batches):
        acc: dict = {}
        for batch in batches:
            groups = batch.column(group)
            kind = groups.type
            values = np.stack([batch.column(v).to_numpy(zero_copy_only=False) for v in variables])
            for g in groups.unique().to_pylist():
                own = groups.is_null() if g is None else pc.equal(groups, g).fill_null(False)
                x = values[:, own.to_numpy(zero_copy_only=False)]
                shift = np.array([shifts.get((g, v)) or 0.0 for v in variables])
                ind = ~np.isnan(x)
                xs = np.where(ind, x - shift[:, None], 0.0)
                parts = [xs, xs * xs, ind.astype("float64")]
                gram = np.vstack([p[:n_rows] for p in parts]) @ np.vstack(parts).T
                acc[g] = acc[g] + gram if g in acc else gram
        for g, gram in acc.items():
            yield pa.RecordBatch.from_pydict({group: pa.array([g], kind), "gram": [gram.reshape(-1)]})

    return run


def correlation_matrix(
    df: DataFrame, variables: list[str], group: str = "split", shifts: dict | None = None, n_rows: int | None = None
) -> DataFrame:
    """``(group, var_a, var_b, corr)`` for every ordered pair, diagonal
    included, each over the rows where both are present.  With ``n_rows``,
    ``var_a`` is one of that many first variables.

    Executors reduce their rows to one Gram matrix per group (size grows
    with the number of variables, not rows); Spark sums them; the driver
    turns the bounded sums into coefficients.  Each variable is shifted by
    ``shifts[(group, variable)]`` (default: its mean) before squaring, which
    keeps the sums well conditioned; any shift gives the same coefficients.
    """
    spark: SparkSession = df.sparkSession
    k = len(variables)
    m = n_rows or k
    cols = [F.col(group)] + [present(F.col(v).cast("double")).alias(v) for v in variables]
    data = df.select(*cols)
    if shifts is None:
        means = data.groupBy(group).agg(*[F.avg(v).alias(v) for v in variables]).collect()
        shifts = {(r[group], v): r[v] for r in means for v in variables}
    schema = T.StructType([df.schema[group], T.StructField("gram", T.ArrayType(T.DoubleType()))])
    partials = data.mapInArrow(_gram_partials(group, variables, shifts, m), schema)
    totals = (
        partials.withColumn("gram", array_to_vector("gram"))
        .groupBy(group)
        .agg(Summarizer.sum(F.col("gram")).alias("gram"))
        .select(group, vector_to_array("gram").alias("gram"))
        .collect()
    )
    rows = []
    for r in totals:
        # by what stands for the row's variable, then for the column's
        g = np.array(r["gram"]).reshape(3, m, 3, k)
        n = g[2, :, 2]
        sa, sb = g[0, :, 2], g[2, :, 0]
        saa, sbb = g[1, :, 2], g[2, :, 1]
        with np.errstate(divide="ignore", invalid="ignore"):
            va, vb = saa - sa * sa / n, sbb - sb * sb / n
            corr = (g[0, :, 0] - sa * sb / n) / np.sqrt(va * vb)
        # A constant variable leaves only rounding noise, which grows with the
        # squares that cancel out and with the size of the values themselves.
        scale = np.array([abs(shifts.get((r[group], v)) or 0.0) for v in variables])
        flat_a = va <= 1e-12 * saa + (1e-10 * scale[:m, None]) ** 2 * n
        flat_b = vb <= 1e-12 * sbb + (1e-10 * scale) ** 2 * n
        ok = (n >= 2) & ~flat_a & ~flat_b & np.isfinite(corr)
        for i, a in enumerate(variables[:m]):
            for j, b in enumerate(variables):
                value = float(np.clip(corr[i, j], -1.0, 1.0)) if ok[i, j] else None
                rows.append((r[group], a, b, value))
    out_schema = T.StructType(
        [df.schema[group], T.StructField("var_a", T.StringType()), T.StructField("var_b", T.StringType()),
         T.StructField("corr", T.DoubleType())]
    )
    return spark.createDataFrame(rows, out_schema)
