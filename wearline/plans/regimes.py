"""How far readings lie from what is normal for their fleet in the same operating regime.

A regime is the first operating setting, rounded to a whole number.  Fleets that switch
regimes shift all their sensor levels with every switch, which hides wear; deviations from
the regime's own level show it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import present
from wearline.operators.curation import CHUNK, current_readings, registered_units
from wearline.operators.joins import with_facts
from wearline.operators.labels import attach_unit_info
from wearline.plans.sql_parts import CURRENT_READINGS, clean
from wearline.schema import CYCLE, SENSORS, UNIT
from wearline.session import checkpoint_clustered
from wearline.sources.tables import Tables

GROUP = ["fleet", "regime"]


def regime(setting: str = "operational_set_1") -> Column:
    """The setting as a whole number, halves away from zero; NULL when missing."""
    return F.round(present(setting)).try_cast("int")


def deviation_col(channel: str) -> str:
    return f"{channel}_deviation"


def with_deviations(readings: DataFrame, channels: list[str]) -> DataFrame:
    """Add ``regime`` and ``<channel>_deviation``: the distance from the mean of the same fleet
    and regime, in sample standard deviations.

    ``readings`` has a ``fleet`` and is read twice.  A deviation is NULL where the value or the
    regime is missing, or where the group has fewer than two values or only equal ones.
    A group may hold much of the table: it is summed up by many tasks, and its level is
    brought to its readings, not the other way round.
    """
    rows = readings.withColumn("regime", regime())
    values = {c: present(c) for c in channels}
    levels = rows.where("regime is not null").groupBy(*GROUP).agg(
        F.count("*").alias("_rows"),
        *(F.avg(v).alias(f"_mean_{c}") for c, v in values.items()),
        # equal values can differ from their own mean in the last digit
        *(F.when(F.min(v) < F.max(v), F.stddev_samp(v)).alias(f"_sd_{c}") for c, v in values.items()),
    )
    total = readings.count()
    joined = with_facts(rows, levels, GROUP, "_rows", total)
    scaled = {deviation_col(c): F.try_divide(v - F.col(f"_mean_{c}"), F.col(f"_sd_{c}")) for c, v in values.items()}
    return joined.withColumns(scaled).select(*rows.columns, *scaled)


def fleet_readings(spark: SparkSession, root: str) -> DataFrame:
    """Current readings of registered units with their fleet and split."""
    t = Tables(spark, root)
    return attach_unit_info(current_readings(t.cycle_readings), registered_units(t.fleet_units))


def regime_deviation(spark: SparkSession, root: str) -> DataFrame:
    """Every sensor's deviation from its fleet's level in the same regime, per current reading."""
    readings = checkpoint_clustered(fleet_readings(spark, root).select(UNIT, CYCLE, CHUNK, "fleet", "operational_set_1", *SENSORS))
    entries = F.array(*(F.struct(F.lit(c).alias("channel"), F.col(deviation_col(c)).alias("deviation")) for c in SENSORS))
    return with_deviations(readings, SENSORS).select(UNIT, CYCLE, "fleet", "regime", F.inline(entries))


_SENSOR_STRUCTS = ", ".join(f"{{'channel': '{c}', 'value': {clean(c)}}}" for c in SENSORS)

#: Long rows of the deviations, as the CTE body that other statements build on.
DEVIATIONS = f"""
SELECT unit_id, split, cycle_time, fleet, regime, channel,
       CASE WHEN regime IS NOT NULL AND min(value) OVER g < max(value) OVER g
            THEN (value - avg(value) OVER g) / stddev_samp(value) OVER g END AS deviation
FROM (SELECT unit_id, lower(trim(split)) AS split, cycle_time, upper(trim(fleet_code)) AS fleet,
             CAST(round({clean('operational_set_1')}) AS INTEGER) AS regime, unnest([{_SENSOR_STRUCTS}], recursive := true)
      FROM ({CURRENT_READINGS}) JOIN fleet_units USING (unit_id))
WINDOW g AS (PARTITION BY fleet, regime, channel)
"""

REGIME_DEVIATION_SQL = f"SELECT unit_id, cycle_time, fleet, regime, channel, deviation FROM ({DEVIATIONS})"
