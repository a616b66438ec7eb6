"""Order-dependent results without a single-task sort.

``ordered_positions`` numbers rows 1, 2, ... within each group in a given
order and keeps running sums, the distributed way: rows are range
partitioned and sorted, materialised once so partition membership is
fixed, counted per partition, and each row's position is its partition's
offset plus its rank inside the partition.  Only one small row per
(partition, group) reaches the offset computation, so a group as large as
the whole table is still handled by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.session import checkpoint_root

_PID = "_pid"


def _materialised(df: DataFrame, keys: list[str]) -> DataFrame:
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return ranged.checkpoint(eager=True)


def ordered_positions(
    df: DataFrame,
    order_cols: list[str],
    group_cols: list[str] | None = None,
    running: list[str] | None = None,
    position: str = "position",
) -> DataFrame:
    """Add ``position`` (1-based, consecutive within each group by
    ``order_cols``) and, for each column in ``running``, ``<c>__sum`` and
    ``<c>__count``: the sum and count of its non-NULL values over positions
    1..position of the group."""
    group_cols = list(group_cols or [])
    running = list(running or [])
    keys = group_cols + order_cols
    fixed = _materialised(df, keys).withColumn(_PID, F.spark_partition_id())

    totals = fixed.groupBy(_PID, *group_cols).agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c).alias(f"_s_{c}") for c in running],
        *[F.count(c).alias(f"_c_{c}") for c in running],
    )
    before = Window.partitionBy(*group_cols).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        _PID,
        *group_cols,
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off_n"),
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_off_s_{c}") for c in running],
        *[F.coalesce(F.sum(f"_c_{c}").over(before), F.lit(0)).alias(f"_off_c_{c}") for c in running],
    )

    inside = Window.partitionBy(_PID, *group_cols).orderBy(*order_cols)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    local = fixed.withColumns(
        {"_lpos": F.row_number().over(inside)}
        | {f"_ls_{c}": F.sum(c).over(upto) for c in running}
        | {f"_lc_{c}": F.count(c).over(upto) for c in running}
    )
    out = local.join(offsets, [_PID, *group_cols])
    out = out.withColumn(position, (F.col("_off_n") + F.col("_lpos")).cast("long"))
    for c in running:
        partial = F.col(f"_ls_{c}")
        out = out.withColumn(
            f"{c}__sum",
            F.when(partial.isNull() & (F.col(f"_off_c_{c}") == 0), F.lit(None)).otherwise(
                F.coalesce(partial, F.lit(0)) + F.col(f"_off_s_{c}")
            ),
        ).withColumn(f"{c}__count", (F.col(f"_lc_{c}") + F.col(f"_off_c_{c}")).cast("long"))
    helpers = [c for c in out.columns if c.startswith("_") and c not in df.columns and c != position]
    return out.drop(*helpers)


def exact_median(df: DataFrame, value: str, group_cols: list[str]) -> DataFrame:
    """Exact median of ``value`` per group over non-NULL values (mean of the
    two middle values for an even count), by distributed ranking rather
    than by gathering a group's values in one place."""
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, value)
    ranked = ordered_positions(vals, [value], group_cols, position="_pos")
    sizes = ranked.groupBy(*group_cols).agg(F.max("_pos").alias("_size"))
    middle = ranked.join(sizes, group_cols).where(
        (F.col("_pos") == F.floor((F.col("_size") + 1) / 2)) | (F.col("_pos") == F.ceil((F.col("_size") + 1) / 2))
    )
    return middle.groupBy(*group_cols).agg(F.avg(value).alias("median"))
