"""When machines began to wear, and how long they will last, from regime deviations.

* ``predict_rul_censored``: remaining life from a survival model that also learns from
  machines still running.
* ``wear_onset_per_unit``: the first lasting rise of sensor4 over its normal level.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators import models as ML
from wearline.operators.curation import CHUNK, current_truth
from wearline.operators.features import rolling_means
from wearline.operators.labels import SPLITS
from wearline.operators.survival import fit_weibull
from wearline.plans.regimes import deviation_col, fleet_readings, with_deviations
from wearline.schema import CLASSIFICATION_CHANNELS, CYCLE, UNIT, mean_col
from wearline.session import checkpoint_clustered
from wearline.sources.tables import Tables


def unit_lives(readings: DataFrame, truth: DataFrame) -> DataFrame:
    """Each unit's ``last_cycle`` and the cycle it fails at (``life``), NULL if unknown."""
    last = readings.groupBy(UNIT).agg(F.first("split").alias("split"), F.max(CYCLE).alias("last_cycle"))
    known = last.join(truth.select(UNIT, F.col("rul").alias("_truth")), UNIT, "left")
    life = F.when(F.col("split") == "train", F.col("last_cycle")).otherwise(F.col("last_cycle") + F.col("_truth"))
    return known.select(UNIT, "last_cycle", life.alias("life"))


def deviating_readings(spark: SparkSession, root: str, channels: list[str]) -> DataFrame:
    """Current readings of train and test units with the channels' regime deviations.

    All registered units of a fleet shape its normal level."""
    readings = checkpoint_clustered(fleet_readings(spark, root).select(UNIT, CYCLE, CHUNK, "fleet", "split", "operational_set_1", *channels))
    return with_deviations(readings, channels).where(F.col("split").isin(*SPLITS)).drop(*channels)


# ----------------------------------------------------------------- survival

def predict_rul_censored(spark: SparkSession, root: str) -> DataFrame:
    """Remaining life of every test unit at its latest usable reading, beside the truth.

    Train units have failed; test units are known to have lasted until their last cycle.
    Every unit counts the same, however many readings it has.  The forecast is the median
    lifetime, NULL when the readings do not determine a model."""
    deviations = [deviation_col(c) for c in CLASSIFICATION_CHANNELS]
    features = [mean_col(c) for c in deviations]
    readings = deviating_readings(spark, root, CLASSIFICATION_CHANNELS).repartition(UNIT, CHUNK)
    smooth = rolling_means(readings.select(UNIT, "split", CYCLE, CHUNK, *deviations), deviations)
    smooth = smooth.select(UNIT, "split", CYCLE, *features).persist(StorageLevel.MEMORY_AND_DISK)
    lives = unit_lives(smooth, current_truth(Tables(spark, root).rul_truth))
    usable = smooth.where(ML.is_complete(features))
    units = usable.groupBy(UNIT).agg(F.count("*").alias("n")).join(lives, UNIT)
    rows = usable.join(units, UNIT).select(
        *features, (F.col("last_cycle") - F.col(CYCLE) + 1).alias("time"), (F.col("split") == "train").cast("int").alias("ended"), (1 / F.col("n")).alias("weight")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    model = fit_weibull(rows, features, "time", "ended", "weight")
    rows.unpersist()

    last = usable.where("split = 'test'").groupBy(UNIT).agg(F.max(CYCLE).alias(CYCLE), *(F.max_by(c, CYCLE).alias(c) for c in features))
    forecast = F.lit(None).cast("double") if model is None else model.median() - 1
    result = last.join(lives, UNIT).select(UNIT, CYCLE, forecast.alias("predicted_rul"), (F.col("life") - F.col(CYCLE)).cast("int").alias("truth_rul"))
    result = result.checkpoint()
    smooth.unpersist()
    return result


# --------------------------------------------------------------- wear onset

def rising_sums(readings: DataFrame, value: str, slack: float) -> DataFrame:
    """Add ``level``, a sum that grows by ``value - slack`` with every reading and never falls
    below 0, and ``lifted``, whether this reading took it from 0 to above.

    The level is how far the plain running sum stands above its lowest point so far.  Sums
    and lowest points of a unit's earlier chunks are carried over, so that a long history is
    added up by many tasks.  Readings without a value change nothing.
    """
    inside = Window.partitionBy(UNIT, CHUNK).orderBy(CYCLE)
    change = F.coalesce(F.col(value) - slack, F.lit(0.0))
    local = readings.withColumn("_sum", F.sum(change).over(inside))
    local = local.withColumns({"_low": F.min("_sum").over(inside), "_previous": F.lag("_sum").over(inside)})
    local = local.withColumn("_previous_low", F.lag("_low").over(inside))
    chunks = local.groupBy(UNIT, CHUNK).agg(F.max_by("_sum", CYCLE).alias("_total"), F.min("_sum").alias("_least"))
    earlier = Window.partitionBy(UNIT).orderBy(CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.withColumn("_before", F.coalesce(F.sum("_total").over(earlier), F.lit(0.0)))
    lowest = F.least(F.lit(0.0), F.min(F.col("_before") + F.col("_least")).over(earlier))
    chunks = chunks.select(UNIT, CHUNK, "_before", lowest.alias("_lowest"))
    joined = local.join(chunks.hint("shuffle_hash"), [UNIT, CHUNK])

    def level(total: Column, low: Column) -> Column:
        here = F.col("_before") + total
        return here - F.least(F.col("_lowest"), F.col("_before") + low)

    before = F.coalesce(level(F.col("_previous"), F.col("_previous_low")), F.col("_before") - F.col("_lowest"))
    now = level(F.col("_sum"), F.col("_low"))
    return joined.select(*readings.columns, now.alias("level"), ((now > 0) & (before <= 0)).alias("lifted"))


def wear_onset_per_unit(spark: SparkSession, root: str, channel: str = "sensor4", slack: float = 0.5, limit: float = 5.0) -> DataFrame:
    """The cycle at which each unit's sensor began to rise for good, the one at which that
    became certain, and the life left then.

    Deviations over ``slack`` add up until the sum passes ``limit``.  All are NULL for a unit
    that never gets there."""
    readings = deviating_readings(spark, root, [channel]).repartition(UNIT, CHUNK)
    summed = rising_sums(readings.select(UNIT, "split", CYCLE, CHUNK, deviation_col(channel)), deviation_col(channel), slack).checkpoint()
    lives = unit_lives(summed, current_truth(Tables(spark, root).rul_truth))
    detected = summed.where(F.col("level") > limit).groupBy(UNIT).agg(F.min(CYCLE).alias("detected_cycle"))
    lifts = summed.where("lifted").select(UNIT, CYCLE).join(detected, UNIT).where(F.col(CYCLE) <= F.col("detected_cycle"))
    onsets = lifts.groupBy(UNIT).agg(F.max(CYCLE).alias("onset_cycle"), F.first("detected_cycle").alias("detected_cycle"))
    return lives.join(onsets, UNIT, "left").select(
        UNIT, "onset_cycle", "detected_cycle", (F.col("life") - F.col("detected_cycle")).cast("int").alias("rul_at_detection")
    )
