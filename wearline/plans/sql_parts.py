"""Shared fragments of the SQL statements that tests run in DuckDB to check
the Spark jobs.  Each fragment is a CTE body over the delivered tables
registered as views under their own names."""

from __future__ import annotations

from wearline.schema import CHANNELS


def clean(c: str) -> str:
    """A channel with NaN read as NULL."""
    return f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END"


def rolling_mean(keys: str, value: str = "value") -> str:
    """The mean of a reading's value and the three before it; equal values are their own mean."""
    v = clean(value)
    frame = f"OVER (PARTITION BY {keys} ORDER BY cycle_time ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN min({v}) {frame} = max({v}) {frame} THEN min({v}) {frame} ELSE avg({v}) {frame} END"


CURRENT_READINGS = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY unit_id, cycle_time
                               ORDER BY received_at DESC, reading_id DESC) AS rn_
  FROM cycle_readings WHERE cycle_time IS NOT NULL)
WHERE rn_ = 1
"""

CURRENT_TRUTH = """
SELECT unit_id, rul, reported_at FROM (
  SELECT unit_id, rul, reported_at,
         row_number() OVER (PARTITION BY unit_id ORDER BY reported_at DESC, rul DESC) AS rn_
  FROM rul_truth WHERE rul IS NOT NULL)
WHERE rn_ = 1
"""

CHANNEL_LIST = ", ".join(CHANNELS)

LABELLED = f"""
WITH cur AS ({CURRENT_READINGS}),
units AS (SELECT unit_id, lower(trim(split)) AS split FROM fleet_units
          WHERE lower(trim(split)) IN ('train', 'test')),
truth AS ({CURRENT_TRUTH}),
life AS (SELECT unit_id, max(cycle_time) AS last_cycle FROM cur GROUP BY unit_id),
lab AS (
  SELECT c.unit_id, u.split, c.cycle_time,
         CAST(CASE WHEN u.split = 'train' THEN l.last_cycle - c.cycle_time
                   ELSE t.rul + l.last_cycle - c.cycle_time END AS INTEGER) AS rul,
         {CHANNEL_LIST}
  FROM cur c JOIN units u USING (unit_id) JOIN life l USING (unit_id)
  LEFT JOIN truth t USING (unit_id))
SELECT unit_id, split, cycle_time, rul,
       CASE WHEN rul <= 30 THEN 1 ELSE 0 END AS classification, {CHANNEL_LIST}
FROM lab
"""


def long_channels(source: str, keys: str) -> str:
    """One row per source row and channel: ``keys, channel, value``."""
    structs = ", ".join(f"{{'channel': '{c}', 'value': {c}}}" for c in CHANNELS)
    return f"SELECT {keys}, unnest([{structs}], recursive := true) FROM {source}"


FEATURES_LONG = f"""
WITH lab AS ({LABELLED}),
long_ AS ({long_channels('lab', 'unit_id, split, cycle_time, rul, classification')}),
var_ AS (SELECT split, channel, var_samp({clean('value')}) AS v, count({clean('value')}) AS n
         FROM long_ GROUP BY split, channel),
flat AS (SELECT DISTINCT channel FROM var_ WHERE n < 2 OR v <= 0.05),
kept AS (SELECT * FROM long_ WHERE channel NOT IN (SELECT channel FROM flat)),
rolled AS (
  SELECT *, {rolling_mean('unit_id, channel')} AS mean4
  FROM kept),
bounds AS (
  SELECT *, min(mean4) OVER (PARTITION BY unit_id, channel) AS lo_,
            max(mean4) OVER (PARTITION BY unit_id, channel) AS hi_
  FROM rolled)
SELECT unit_id, split, cycle_time, rul, classification, channel, value, mean4,
       CASE WHEN hi_ = lo_ OR mean4 IS NULL THEN NULL ELSE (mean4 - lo_) / (hi_ - lo_) END AS norm
FROM bounds
"""
