"""Curated tables kept up to date by merges: current readings and current truth.

``upsert_*`` merge a batch into a table that stays and return
the table's current content; reruns with the same input change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.operators.curation import chunk_of, merge_readings, merge_truth
from wearline.plans.sql_parts import CURRENT_TRUTH
from wearline.schema import TABLES, UNIT
from wearline.session import scratch_path
from wearline.sources.bucketed import BucketedTable, replace
from wearline.sources.tables import Tables

READING_COLUMNS = list(TABLES["cycle_readings"].fieldNames())


def readings_table(spark: SparkSession, path: str) -> BucketedTable:
    """The current readings; ``ledger`` beside it knows the deliveries seen."""
    return BucketedTable(spark, f"{path}/data", [UNIT, chunk_of()])


def apply_readings(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of deliveries into the curated readings at ``path``."""
    data, seen = readings_table(spark, path), BucketedTable(spark, f"{path}/ledger", [UNIT, chunk_of()])
    current, ledger = merge_readings(data.read(batch), seen.read(batch), batch)
    current = current.select(*READING_COLUMNS, "n_deliveries")
    replace((data, current), (seen, ledger))
    stored = data.read()
    return current if stored is None else stored


def upsert_readings(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge every delivered reading into the curated per-cycle table and return it."""
    target = path or scratch_path(spark, "curated_readings")
    return apply_readings(spark, target, Tables(spark, root).cycle_readings)


UPSERT_READINGS_SQL = """
SELECT * EXCLUDE (rn_) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.unit_id, r.cycle_time ORDER BY r.received_at DESC, r.reading_id DESC) AS rn_,
         count(DISTINCT r.reading_id) OVER (PARTITION BY r.unit_id, r.cycle_time) AS n_deliveries
  FROM cycle_readings r WHERE r.cycle_time IS NOT NULL)
WHERE rn_ = 1
"""


def apply_truth(spark: SparkSession, path: str, batch: DataFrame) -> DataFrame:
    """Merge one batch of truth reports into the current truth at ``path``."""
    data, seen = BucketedTable(spark, f"{path}/data", [UNIT]), BucketedTable(spark, f"{path}/ledger", [UNIT])
    current, ledger = merge_truth(data.read(batch), seen.read(batch), batch)
    replace((data, current), (seen, ledger))
    stored = data.read()
    return current if stored is None else stored


def upsert_rul_truth(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Merge every truth report into one current remaining-life value per unit."""
    target = path or scratch_path(spark, "curated_truth")
    return apply_truth(spark, target, Tables(spark, root).rul_truth)


UPSERT_RUL_TRUTH_SQL = f"""
WITH cur AS ({CURRENT_TRUTH}),
n AS (SELECT unit_id, count(*) AS n_reports FROM (SELECT DISTINCT unit_id, reported_at, rul FROM rul_truth
                                                    WHERE rul IS NOT NULL) GROUP BY unit_id)
SELECT cur.unit_id, cur.rul, cur.reported_at, n.n_reports FROM cur JOIN n USING (unit_id)
"""
