"""Remaining-useful-life and alarm-zone labels.

A train unit runs to failure, so its last cycle is the failure and
``rul = last_cycle - cycle_time``.  A test unit's history stops early; its
truth report says how many cycles remained after the last one, so
``rul = truth + last_cycle - cycle_time``, NULL without a report.  The
alarm zone is ``rul <= 30``; a NULL ``rul`` counts as the warning zone.

Per-unit facts (split, last cycle, truth) are computed on small tables and
attached to the readings on ``(unit_id, chunk)``, the key the readings are
already clustered by, so labelling adds no shuffle of the readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wearline.operators.curation import CHUNK
from wearline.schema import ALARM_WINDOW, CYCLE, UNIT

SPLITS = ("train", "test")


def build_side(small: DataFrame) -> DataFrame:
    """Mark a per-chunk table as the hashed side of its join with the
    readings.  The readings then stream through the join, keep their
    clustering by (unit, chunk), and are never broadcast or re-sorted."""
    return small.hint("shuffle_hash")


def alarm_zone(rul: str = "rul", window: int = ALARM_WINDOW):
    """1 (alarm) when ``rul <= window``, else 0, also for a NULL ``rul``."""
    return F.when(F.col(rul) <= window, 1).otherwise(0)


def unit_chunks(current: DataFrame) -> DataFrame:
    """One row per ``(unit_id, chunk)`` with the chunk's greatest cycle."""
    return current.groupBy(UNIT, CHUNK).agg(F.max(CYCLE).alias("_chunk_last"))


def unit_life(chunks: DataFrame) -> DataFrame:
    """Greatest observed cycle per unit."""
    return chunks.groupBy(UNIT).agg(F.max("_chunk_last").alias("last_cycle"))


def label_readings(
    current: DataFrame,
    units: DataFrame,
    truth: DataFrame,
    window: int = ALARM_WINDOW,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Label current readings of registered train and test units.

    ``current`` comes from ``current_readings`` (with its chunk column),
    ``units`` from ``registered_units`` and ``truth`` from ``current_truth``.
    Returns the readings with ``split``, ``rul`` and ``classification``
    added and the chunk column kept for later per-unit steps.  ``chunks``
    may give ``unit_chunks`` where they are cheaper to make than from ``current``.
    """
    chunks = unit_chunks(current) if chunks is None else chunks
    unit_info = (
        units.where(F.col("split").isin(*SPLITS))
        .select(UNIT, "split")
        .join(unit_life(chunks), UNIT)
        .join(truth.select(UNIT, F.col("rul").alias("_truth")), UNIT, "left")
        .select(
            UNIT,
            "split",
            F.when(F.col("split") == "train", F.col("last_cycle"))
            .otherwise(F.col("_truth") + F.col("last_cycle"))
            .alias("_life"),
        )
    )
    chunk_info = chunks.select(UNIT, CHUNK).join(unit_info, UNIT)
    return (
        current.join(build_side(chunk_info), [UNIT, CHUNK])
        .withColumn("rul", (F.col("_life") - F.col(CYCLE)).cast("int"))
        .withColumn("classification", alarm_zone("rul", window))
        .drop("_life")
    )


def judged_lives(readings: DataFrame, units: DataFrame, truth: DataFrame) -> DataFrame:
    """Each test unit whose remaining life is known, and its whole ``life`` in cycles.

    Needs only the key columns of ``readings``, in any state of delivery, because copies
    and corrections do not move a unit's last cycle.
    """
    last = readings.where(F.col(CYCLE).isNotNull()).groupBy(UNIT).agg(F.max(CYCLE).alias("_last"))
    known = units.where(F.col("split") == "test").select(UNIT).join(truth.where(F.col("rul").isNotNull()), UNIT)
    return known.join(last, UNIT).select(UNIT, (F.col("rul") + F.col("_last")).alias("life"))


def attach_unit_info(current: DataFrame, info: DataFrame) -> DataFrame:
    """Add per-unit columns of ``info`` (one row per unit) to readings
    clustered by (unit, chunk), through the small per-chunk table, so the
    readings are neither reshuffled nor joined on a skewed unit key.
    Readings of units missing from ``info`` are dropped."""
    chunk_info = unit_chunks(current).select(UNIT, CHUNK).join(info, UNIT)
    return current.join(build_side(chunk_info), [UNIT, CHUNK])
