"""The smoothed readings that a stored score could rest on when it was made."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import present
from wearline.operators.curation import collapse_copies, current_readings
from wearline.operators.features import rolling_means
from wearline.plans.sql_parts import CURRENT_READINGS, clean, rolling_mean
from wearline.schema import CLASSIFICATION_CHANNELS, CYCLE, ROLLING_WIDTH, UNIT, mean_col
from wearline.session import scratch_path
from wearline.sources.tables import Tables, saved


def means_known_at(deliveries: DataFrame, moments: DataFrame, channels: list[str], width: int = ROLLING_WIDTH) -> DataFrame:
    """The rolling means at a unit's cycle as they were at a moment.

    ``moments`` has a ``key``, ``unit_id``, ``cycle_time`` and ``at``.  Only deliveries received
    by then count: the latest one of each cycle, and where a cycle had none yet, an earlier
    cycle takes its place.  No row comes back for a cycle that had not arrived itself.

    Cycles are looked up in short blocks around the one asked for.  The few moments that
    find too little there try again in blocks eight times as long.
    """
    spark = deliveries.sparkSession
    deliveries = deliveries.where(F.col(CYCLE).isNotNull()).select(
        UNIT, F.col(CYCLE).alias("_cycle"), "received_at", "reading_id", *(present(c).alias(c) for c in channels)
    )
    firsts = deliveries.groupBy(UNIT).agg(F.min("_cycle").alias("_first"))
    left = saved(moments.join(firsts, UNIT), scratch_path(spark, "moments"))
    length, found = width, []
    while not left.isEmpty():
        block = F.floor(F.col(CYCLE) / length)
        asked = left.withColumn("_block", F.explode(F.array(block - 1, block)))
        blocks = deliveries.withColumn("_block", F.floor(F.col("_cycle") / length))
        known = asked.join(blocks, [UNIT, "_block"]).where((F.col("_cycle") <= F.col(CYCLE)) & (F.col("received_at") <= F.col("at")))
        version = F.struct("received_at", "reading_id")
        latest = F.max_by(F.struct(*channels), version).alias("_latest")  # one version for all channels
        cycles = known.groupBy("key", CYCLE, "_first", "_cycle").agg(latest).select("key", CYCLE, "_first", "_cycle", "_latest.*")
        place = F.row_number().over(Window.partitionBy("key").orderBy(F.col("_cycle").desc()))
        frames = cycles.withColumn("_place", place).where(F.col("_place") <= width).groupBy("key", CYCLE, "_first").agg(
            F.count("*").alias("_n"), F.max("_cycle").alias("_latest"),
            *(F.when(F.min(c) == F.max(c), F.min(c)).otherwise(F.avg(c)).alias(mean_col(c, width)) for c in channels),
        )
        frames = frames.where(F.col("_latest") == F.col(CYCLE))
        whole = (F.col("_n") == width) | ((block - 1) * length <= F.col("_first"))
        frames = saved(frames.withColumn("_whole", whole), scratch_path(spark, "frames"))
        found.append(frames.where("_whole").select("key", *(mean_col(c, width) for c in channels)))
        left = saved(left.join(frames.where("not _whole").select("key"), "key", "left_semi"), scratch_path(spark, "moments"))
        length *= 8
    if not found:
        return spark.createDataFrame([], "key long, " + ", ".join(f"{mean_col(c, width)} double" for c in channels))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def features_as_scored(spark: SparkSession, root: str) -> DataFrame:
    """For every stored score, the smoothed channels as they were known when it was made
    (``mean4_then``), beside those of today (``mean4_now``).

    They differ where a score was made on missing readings or on ones corrected since."""
    t = Tables(spark, root)
    channels = CLASSIFICATION_CHANNELS
    scores = t.model_scores.dropDuplicates(["score_id"]).select("score_id", "model_name", UNIT, CYCLE, "scored_at")
    deliveries = saved(collapse_copies(t.cycle_readings.select("reading_id", UNIT, CYCLE, "received_at", *channels)), scratch_path(spark, "deliveries"))
    now = rolling_means(current_readings(deliveries, copies=False), channels).select(UNIT, CYCLE, *(F.col(mean_col(c)).alias(f"now_{c}") for c in channels))
    moments = scores.select(F.col("score_id").alias("key"), UNIT, CYCLE, F.col("scored_at").alias("at")).where(F.col(CYCLE).isNotNull())
    then = means_known_at(deliveries, moments, channels).withColumnRenamed("key", "score_id")
    both = scores.join(then, "score_id", "left").join(now, [UNIT, CYCLE], "left")
    entries = (F.struct(F.lit(c).alias("channel"), F.col(mean_col(c)).alias("mean4_then"), F.col(f"now_{c}").alias("mean4_now")) for c in channels)
    return both.select("score_id", "model_name", UNIT, CYCLE, F.inline(F.array(*entries)))


_STRUCTS = ", ".join(f"{{'channel': '{c}', 'value': {clean(c)}}}" for c in CLASSIFICATION_CHANNELS)

FEATURES_AS_SCORED_SQL = f"""
WITH s AS (SELECT DISTINCT score_id, model_name, unit_id, cycle_time, scored_at FROM model_scores),
v AS (SELECT s.score_id, r.*, s.cycle_time AS asked,
             row_number() OVER (PARTITION BY s.score_id, r.cycle_time ORDER BY r.received_at DESC, r.reading_id DESC) AS rn
      FROM s JOIN cycle_readings r ON r.unit_id = s.unit_id AND r.cycle_time <= s.cycle_time AND r.received_at <= s.scored_at),
f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY cycle_time DESC) AS place FROM v WHERE rn = 1)
      WHERE place <= 4),
then_ AS (SELECT score_id, channel, avg(value) AS mean4 FROM (SELECT score_id, asked, cycle_time, unnest([{_STRUCTS}], recursive := true) FROM f)
          GROUP BY score_id, channel, asked HAVING max(cycle_time) = asked),
now_ AS (SELECT unit_id, cycle_time, channel, {rolling_mean('unit_id, channel')} AS mean4
         FROM (SELECT unit_id, cycle_time, unnest([{_STRUCTS}], recursive := true) FROM ({CURRENT_READINGS})))
SELECT s.score_id, model_name, s.unit_id, s.cycle_time, c.channel, t.mean4 AS mean4_then, n.mean4 AS mean4_now
FROM s CROSS JOIN (SELECT unnest({CLASSIFICATION_CHANNELS}) AS channel) c
LEFT JOIN then_ t ON t.score_id = s.score_id AND t.channel = c.channel
LEFT JOIN now_ n ON n.unit_id = s.unit_id AND n.cycle_time = s.cycle_time AND n.channel = c.channel
"""
