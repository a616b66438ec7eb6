"""What those who run the machines need: the next overhauls, and whether models still fit.

* ``maintenance_schedule``: overhaul dates per site from stored forecasts.
* ``sensor_drift``: how far running machines have moved from those that models learned from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code, present, safe_ratio, split_name
from wearline.operators.curation import current_readings
from wearline.operators.labels import SPLITS
from wearline.operators.ordering import ordered_positions
from wearline.plans.regimes import fleet_readings
from wearline.plans.scores import latest_scores
from wearline.plans.sql_parts import CURRENT_READINGS, clean, long_channels
from wearline.schema import CHANNELS, CYCLE, UNIT
from wearline.sources.tables import Tables


def maintenance_schedule(spark: SparkSession, root: str, model_name: str = "rul_lin_v3") -> DataFrame:
    """The test units of every site in the order in which they are due for overhaul.

    A unit is due when its latest forecast runs out, counted in its fleet's hours a cycle
    from the reading that was scored; a negative forecast means at once."""
    t = Tables(spark, root)
    units = t.fleet_units.where(split_name("split") == "test").select(UNIT, fleet_code("fleet_code").alias("fleet_code"))
    units = units.join(t.fleet_catalog.select("fleet_code", "site_name", "mean_cycle_hours"), "fleet_code")
    scores = latest_scores(t.model_scores.where(F.col("model_name") == model_name)).where("predicted_rul is not null")
    readings = current_readings(t.cycle_readings.select("reading_id", UNIT, CYCLE, "recorded_at", "received_at"))
    scored = scores.select(UNIT, CYCLE, "predicted_rul").join(readings.select(UNIT, CYCLE, "recorded_at"), [UNIT, CYCLE])
    latest = scored.groupBy(UNIT).agg(F.max_by(F.struct(F.col(CYCLE).alias("last_cycle"), "predicted_rul", "recorded_at"), CYCLE).alias("s"))
    hours = F.greatest(F.col("predicted_rul"), F.lit(0.0)) * F.col("mean_cycle_hours")
    due = F.unix_micros("recorded_at") + F.round(hours * 3.6e9).cast("long")
    rows = latest.select(UNIT, "s.*").join(units, UNIT).withColumn("due", due)
    placed = ordered_positions(rows, ["due", UNIT], ["site_name"])
    # the UTC date, whatever the session's time zone
    due_on = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("due") / 86_400_000_000).cast("int"))
    return placed.select("site_name", F.col("position").cast("int"), UNIT, "last_cycle", "predicted_rul", due_on.alias("due_on"))


MAINTENANCE_SCHEDULE_SQL = f"""
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY unit_id, cycle_time ORDER BY scored_at DESC, score_id DESC) AS rn
                          FROM model_scores WHERE model_name = 'rul_lin_v3') WHERE rn = 1 AND predicted_rul IS NOT NULL),
l AS (SELECT s.unit_id, s.cycle_time, s.predicted_rul, r.recorded_at FROM s JOIN ({CURRENT_READINGS}) r USING (unit_id, cycle_time)
      QUALIFY row_number() OVER (PARTITION BY s.unit_id ORDER BY s.cycle_time DESC) = 1),
d AS (SELECT c.site_name, l.*, epoch_us(recorded_at) + CAST(round(greatest(predicted_rul, 0) * mean_cycle_hours * 3.6e9) AS BIGINT) AS due
      FROM l JOIN fleet_units u USING (unit_id) JOIN fleet_catalog c ON c.fleet_code = upper(trim(u.fleet_code))
      WHERE lower(trim(u.split)) = 'test')
SELECT site_name, CAST(row_number() OVER (PARTITION BY site_name ORDER BY due, unit_id) AS INTEGER) AS position, unit_id,
       cycle_time AS last_cycle, predicted_rul, CAST(make_timestamp(due) AS DATE) AS due_on
FROM d
"""


def sensor_drift(spark: SparkSession, root: str) -> DataFrame:
    """For each fleet and channel, the greatest difference (``ks``) between the shares of train
    and of test readings up to any value: 0 for equal distributions, 1 for separate ones."""
    readings = fleet_readings(spark, root).where(F.col("split").isin(*SPLITS))
    values = readings.select("fleet", "split", F.inline(F.array(*(F.struct(F.lit(c).alias("channel"), present(c).alias("value")) for c in CHANNELS))))
    group, counts = ["fleet", "channel"], [F.count_if((F.col("split") == s) & F.col("value").isNotNull()).alias(s) for s in SPLITS]
    # equal values become one row before they are put in order
    per_value = values.groupBy(*group, "value").agg(*counts)
    totals = per_value.groupBy(*group).agg(*(F.sum(s).alias(f"n_{s}") for s in SPLITS))
    ordered = ordered_positions(per_value.where("value is not null"), ["value"], group, running=list(SPLITS))
    shares = [safe_ratio(F.col(f"{s}__sum"), F.col(f"n_{s}")) for s in SPLITS]
    widest = ordered.join(totals, group).groupBy(*group).agg(F.max(F.abs(shares[0] - shares[1])).alias("ks"))
    return totals.join(widest, group, "left").select(*group, "n_train", "n_test", "ks")


SENSOR_DRIFT_SQL = f"""
WITH r AS (SELECT upper(trim(fleet_code)) AS fleet, lower(trim(split)) AS split, c.* FROM ({CURRENT_READINGS}) c JOIN fleet_units USING (unit_id)
           WHERE lower(trim(split)) IN ('train', 'test')),
l AS (SELECT fleet, split, channel, {clean('value')} AS value FROM ({long_channels('r', 'fleet, split')})),
n AS (SELECT fleet, channel, count(value) FILTER (WHERE split = 'train') AS n_train, count(value) FILTER (WHERE split = 'test') AS n_test
      FROM l GROUP BY ALL),
f AS (SELECT DISTINCT fleet, channel, count(*) FILTER (WHERE split = 'train') OVER w AS a, count(*) FILTER (WHERE split = 'test') OVER w AS b
      FROM l WHERE value IS NOT NULL WINDOW w AS (PARTITION BY fleet, channel ORDER BY value))
SELECT fleet, channel, n_train, n_test, max(abs(a / nullif(n_train, 0) - b / nullif(n_test, 0))) AS ks
FROM n LEFT JOIN f USING (fleet, channel) GROUP BY ALL
"""
