"""Operating sessions: when each machine ran without a break."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code
from wearline.schema import UNIT
from wearline.sources.bucketed import BucketedTable, replace
from wearline.sources.tables import Tables
from wearline.streaming.runner import locations, run_available, table_stream

SESSION = ["session_start", "session_end", "n_readings"]


def longest_breaks(spark: SparkSession, root: str, cycles: float = 1.5) -> DataFrame:
    """For each unit of a known fleet, the seconds that may pass between two readings of a session."""
    t = Tables(spark, root)
    fleets = t.fleet_catalog.select(F.col("fleet_code").alias("fleet"), (cycles * 3600 * F.col("mean_cycle_hours")).alias("_break"))
    return t.fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet")).join(fleets, "fleet").select(UNIT, "_break")


def joined_up(spans: DataFrame, *within: str) -> DataFrame:
    """Spans of a unit put together where the break between them is short enough."""
    order = Window.partitionBy(UNIT, *within).orderBy("session_start", "session_end")
    so_far = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    gap = (F.unix_micros("session_start") - F.unix_micros(so_far)) / 1e6
    numbered = spans.withColumn("_new", F.coalesce((gap > F.col("_break")).cast("int"), F.lit(0)))
    numbered = numbered.withColumn("_session", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(UNIT, "_break", *within, "_session").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("n_readings").alias("n_readings")
    ).drop("_session")


def sessions(readings: DataFrame, breaks: DataFrame) -> DataFrame:
    """``unit_id, session_start, session_end, n_readings`` from distinct readings.

    Sessions form within months first, so that a machine with a long history is put together
    from a few spans and not from all its readings in one task."""
    at = F.col("recorded_at")
    single = readings.join(breaks, UNIT).select(
        UNIT, "_break", F.trunc(at, "month").alias("_month"), at.alias("session_start"), at.alias("session_end"), F.lit(1).cast("long").alias("n_readings")
    )
    return joined_up(joined_up(single, "_month").drop("_month")).select(UNIT, *SESSION)


def stream_operating_sessions(spark: SparkSession, root: str, table: str | None = None, checkpoint: str | None = None,
                              folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every machine's operating sessions up to date as readings arrive.

    The table ``seen`` holds each reading once.  A batch puts together anew the sessions of
    the units it names, so that late readings extend or join sessions, and repeated ones or
    a repeated batch change nothing."""
    target, progress = locations(spark, "stream_sessions", table, checkpoint)
    seen, known = BucketedTable(spark, f"{target}/seen", [UNIT]), BucketedTable(spark, f"{target}/sessions", [UNIT])
    breaks = longest_breaks(spark, root)

    def merge(batch: DataFrame, _):
        rows = batch.select(UNIT, "reading_id", "recorded_at")
        old = seen.read(rows)
        replace((seen, (rows if old is None else old.unionByName(rows)).distinct()))
        # all units of the touched buckets, since these are replaced as a whole
        readings = seen.read(rows)
        if readings is not None:
            known.n_buckets = seen.n_buckets
            replace((known, sessions(readings, breaks)))

    run_available(table_stream(spark, root, "cycle_readings", max_files_per_trigger, folder), merge, progress, "sessions")
    found = known.read()
    return sessions(Tables(spark, root).cycle_readings.limit(0), breaks) if found is None else found
