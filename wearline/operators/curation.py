"""Current state of delivered records: one reading per unit and cycle, one
truth value per unit.

Readings are clustered by ``(unit_id, chunk)``, where ``chunk`` is the cycle
number divided by ``chunk_cycles``.  Every per-unit computation downstream
(labels, rolling means, per-unit scaling) keys on the same pair, so the
large table is shuffled once, and a unit with an extremely long history is
spread over many tasks instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code, split_name
from wearline.schema import CYCLE, UNIT

# Cycles per chunk.  Ordinary lives are a few hundred cycles, so an ordinary
# unit is a single chunk; only very long histories are split.
CHUNK_CYCLES = 65536
CHUNK = "chunk"
# Copies of one record that may meet in a task.
MANY_COPIES = 1000


def chunk_of(cycle: str = CYCLE, chunk_cycles: int = CHUNK_CYCLES):
    return F.floor(F.col(cycle) / F.lit(chunk_cycles)).cast("int")


def collapse_copies(readings: DataFrame) -> DataFrame:
    """The readings with at most ``MANY_COPIES`` rows per ``reading_id``: rows sharing a
    record id are copies.

    A record that was delivered a huge number of times is reduced to one row, by an aggregate
    that combines copies before anything is shuffled, so it never lands in one task as a
    whole.  All other rows stay where they are: whoever picks one delivery per cycle drops
    their copies anyway, without shuffling the readings once more.
    """
    counts = readings.groupBy("reading_id").agg(F.count(F.lit(1)).alias("_copies"))
    many = F.broadcast(counts.where(F.col("_copies") > MANY_COPIES).select("reading_id"))
    collapsed = readings.join(many, "reading_id", "left_semi").dropDuplicates(["reading_id"])
    return readings.join(many, "reading_id", "left_anti").unionByName(collapsed)


def clustered_by_chunk(readings: DataFrame, chunk_cycles: int = CHUNK_CYCLES) -> DataFrame:
    """Readings with a known cycle, tagged with their chunk and hash-clustered
    by ``(unit_id, chunk)``."""
    return (
        readings.where(F.col(CYCLE).isNotNull())
        .withColumn(CHUNK, chunk_of(CYCLE, chunk_cycles))
        .repartition(UNIT, CHUNK)
    )


def current_readings(
    readings: DataFrame,
    chunk_cycles: int = CHUNK_CYCLES,
    with_deliveries: bool = False,
    keep_chunk: bool = True,
    copies: bool = True,
) -> DataFrame:
    """One row per ``(unit_id, cycle_time)``: the delivery with the greatest
    ``received_at``, ties broken by the greatest ``reading_id``.

    Records with very many copies are collapsed first (``copies=False`` skips
    that for inputs without them); rows without a cycle are set aside.  The winning row is returned with
    all its columns unchanged.  ``n_deliveries`` (optional) counts distinct
    reading ids of the key, so exact re-deliveries count once.
    """
    clustered = clustered_by_chunk(collapse_copies(readings) if copies else readings, chunk_cycles)
    key = Window.partitionBy(UNIT, CHUNK, CYCLE)
    latest = key.orderBy(F.col("received_at").desc(), F.col("reading_id").desc())
    out = clustered.withColumn("_rank", F.row_number().over(latest))
    if with_deliveries:
        out = out.withColumn("n_deliveries", F.size(F.collect_set("reading_id").over(key)).cast("long"))
    out = out.where(F.col("_rank") == 1).drop("_rank")
    return out if keep_chunk else out.drop(CHUNK)


def current_truth(rul_truth: DataFrame) -> DataFrame:
    """One truth value per unit: the report with a value and the greatest
    ``reported_at``, ties broken by the greatest ``rul``.

    Columns: unit_id, rul, reported_at, n_reports (distinct
    ``(reported_at, rul)`` pairs, so exact repeats count once).
    """
    valued = rul_truth.where(F.col("rul").isNotNull())
    return valued.groupBy(UNIT).agg(
        F.max_by("rul", F.struct("reported_at", "rul")).alias("rul"),
        F.max("reported_at").alias("reported_at"),
        F.count_distinct("reported_at", "rul").alias("n_reports"),
    )


def registered_units(fleet_units: DataFrame) -> DataFrame:
    """Registered units with their fleet and split in canonical form."""
    return fleet_units.select(
        UNIT,
        fleet_code("fleet_code").alias("fleet"),
        split_name("split").alias("split"),
    )


def merge_readings(current: DataFrame | None, ledger: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge delivered readings into the curated table.

    ``current`` holds one row per (unit_id, cycle_time) with
    ``n_deliveries``; ``ledger`` the distinct (unit_id, cycle_time,
    reading_id) seen so far.  Rows without a cycle are set aside.  The
    result depends only on the set of deliveries seen, so replaying a batch,
    reordering batches or splitting them differently gives the same table.
    """
    fresh = batch.where(F.col(CYCLE).isNotNull())
    keys = fresh.select(UNIT, CYCLE, "reading_id")
    all_keys = keys if ledger is None else ledger.unionByName(keys)
    new_ledger = all_keys.distinct()
    candidates = fresh if current is None else current.drop("n_deliveries").unionByName(fresh)
    winners = current_readings(candidates).where(F.col(UNIT).isNotNull())
    # The few cycles delivered more than once are attached chunk by chunk, so that the
    # readings keep their clustering and are not shuffled again.
    counts = new_ledger.groupBy(UNIT, CYCLE).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    repeats = counts.groupBy(UNIT, chunk_of().alias(CHUNK)).agg(F.map_from_entries(F.collect_list(F.struct(CYCLE, "_n"))).alias("_repeats"))
    known = winners.join(repeats.hint("shuffle_hash"), [UNIT, CHUNK], "left")
    n_deliveries = F.coalesce(F.try_element_at("_repeats", F.col(CYCLE)), F.lit(1).cast("long"))
    return known.withColumn("n_deliveries", n_deliveries).drop(CHUNK, "_repeats"), new_ledger


def merge_truth(current: DataFrame | None, ledger: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Merge truth reports into one current value per unit; ``ledger`` keeps
    the distinct (unit_id, reported_at, rul) reports with a value."""
    reports = batch.where(F.col("rul").isNotNull()).select(UNIT, "reported_at", "rul")
    everything = reports if ledger is None else ledger.unionByName(reports)
    new_ledger = everything.distinct()
    return current_truth(new_ledger).select(UNIT, "rul", "reported_at", "n_reports"), new_ledger
