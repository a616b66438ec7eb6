"""Smoothed and per-unit scaled channel features.

``rolling_means`` averages each channel over a reading and the
``width - 1`` readings before it in the same unit, counting readings (not
cycles) and skipping missing values.  It runs per ``(unit_id, chunk)``: a
chunk borrows the last ``width - 1`` readings of the unit's
preceding chunks (a small "halo" table with one short array per chunk), so
the result is exact while a long history is processed by many tasks.

``minmax_per_unit`` scales a column to ``[0, 1]`` by the unit's whole
history.  Units spanning several chunks get their bounds from a small
aggregate, all others within their chunk.  The scaling looks at the future
of the unit, so it is not causal; models may use the unscaled means instead.

Spark brings the rows of a chunk together in cycle order.  Tasks then smooth and
scale all channels of some thousand readings at once with numpy.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wearline.functions.columns import present
from wearline.operators.curation import CHUNK
from wearline.schema import CYCLE, ROLLING_WIDTH, UNIT, mean_col, norm_col

# A reading's number in its chunk, and what a chunk's first reading brings from the unit's other chunks.
_PLACE, _EDGE = "_place", "_edge"


def spanning_chunks(df: DataFrame, keys: list[str]) -> DataFrame:
    """``(keys, chunk)`` of the units whose history spans several chunks, and each
    chunk's first cycle (``_first``)."""
    chunks = df.groupBy(*keys, CHUNK).agg(F.min(CYCLE).alias("_first"))
    spanning = chunks.groupBy(*keys).agg(F.count(F.lit(1)).alias("_chunks")).where(F.col("_chunks") > 1)
    return spanning.select(*keys).join(chunks, keys)


def _halo(long_histories: DataFrame, channels: list[str], width: int, keys: list[str]) -> DataFrame:
    """Per ``(unit_id, chunk)`` of units spanning several chunks: the last
    ``width - 1`` readings of the unit before the chunk, as an array of
    arrays of the channels' values in cycle order."""
    last = Window.partitionBy(*keys, CHUNK).orderBy(F.col(CYCLE).desc())
    values = F.array(*[present(c).cast("double") for c in channels]).alias("values")
    tails = (
        long_histories.withColumn("_back", F.row_number().over(last))
        .where(F.col("_back") < width)
        .groupBy(*keys, CHUNK)
        .agg(F.sort_array(F.collect_list(F.struct(CYCLE, values)))["values"].alias("_tail"))
    )
    by_chunk = Window.partitionBy(*keys).orderBy(CHUNK)
    nothing = F.array().cast(tails.schema["_tail"].dataType)
    before = F.concat(*[F.coalesce(F.lag("_tail", k).over(by_chunk), nothing) for k in range(width - 1, 0, -1)])
    halo = F.slice(before, F.greatest(F.size(before) - (width - 2), F.lit(1)), width - 1)
    return tails.select(*keys, CHUNK, halo.alias("halo"))


def _bounds(long_histories: DataFrame, columns: list[str], keys: list[str]) -> DataFrame:
    """The least and greatest value of every column per unit."""
    return long_histories.groupBy(*keys).agg(
        F.array(*[F.min(c).cast("double") for c in columns]).alias("lo"),
        F.array(*[F.max(c).cast("double") for c in columns]).alias("hi"),
    )


def _whole_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows in tables that end where a chunk ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        starts = np.flatnonzero(batch.column(_PLACE).to_numpy() == 1)
        if len(starts):
            held.append(batch.slice(0, starts[-1]))
            if any(part.num_rows for part in held):
                yield pa.Table.from_batches(held)
            held, batch = [], batch.slice(starts[-1])
        held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _by_chunk(df: DataFrame, keys: list[str], added: list[str], edges: DataFrame | None,
              work: Callable[[pa.Table, np.ndarray, list[tuple[int, dict]]], tuple[np.ndarray, np.ndarray]]) -> DataFrame:
    """``df`` with the ``added`` columns that ``work`` makes of whole chunks.

    It gets the rows, their places in their chunks, and the ``edges`` (columns per chunk)
    with the rows where their chunks start.  It returns one row of values for
    each added column, and which of them are NULL.
    """
    columns = df.columns
    if edges is not None:
        # as text, since Spark measures a batch after every row, and walks all of an array column for it
        brought = F.to_json(F.struct(*[c for c in edges.columns if c not in (*keys, CHUNK, "_first")]))
        edges = edges.select(*keys, CHUNK, "_first", brought.alias(_EDGE))
        df = df.join(edges.hint("shuffle_hash"), [*keys, CHUNK], "left")
        df = df.select(*columns, F.when(F.col(CYCLE) == F.col("_first"), F.col(_EDGE)).alias(_EDGE))
    rows = df.withColumn(_PLACE, F.row_number().over(Window.partitionBy(*keys, CHUNK).orderBy(CYCLE)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_chunks(batches):
            own = table.column(_EDGE) if _EDGE in table.column_names else pa.chunked_array([], pa.null())
            marked = np.flatnonzero(own.is_valid().to_numpy()) if len(own) else []
            values, missing = work(table, table.column(_PLACE).to_numpy(), [(int(i), json.loads(own[int(i)].as_py())) for i in marked])
            table = table.select(columns)
            for name, value, mask in zip(added, values, missing, strict=True):
                table = table.append_column(name, pa.array(value, mask=mask))
            yield from table.combine_chunks().to_batches()

    return rows.mapInArrow(run, T.StructType([*rows.select(columns).schema, *(T.StructField(c, T.DoubleType()) for c in added)]))


def _numbers(table: pa.Table, columns: list[str]) -> np.ndarray:
    """One row per column, with NaN for NULL."""
    return np.stack([table.column(c).cast(pa.float64()).to_numpy() for c in columns]) if columns else np.empty((0, table.num_rows))


def frame_means(x: np.ndarray, place: np.ndarray, edges: list[tuple[int, dict]], width: int) -> tuple[np.ndarray, np.ndarray]:
    """The mean of each value and the ``width - 1`` before it in its chunk or borrowed,
    without missing ones (NaN), and where there was none.

    Equal values are their own mean.  Their sum divided by their number can differ
    from them in the last digit, and scaling would stretch that to 0 and 1.
    """
    frames = [x]
    for back in range(1, width):
        earlier = np.full_like(x, np.nan)
        earlier[:, back:] = x[:, :-back]
        earlier[:, place <= back] = np.nan
        for start, edge in edges:
            halo = np.array(edge.get("halo", []), dtype=float)
            for at in range(start, min(start + back, x.shape[1])):
                borrowed = back - (at - start)
                if place[at] == at - start + 1 and borrowed <= len(halo):
                    earlier[:, at] = halo[-borrowed]
        frames.append(earlier)
    count = sum((~np.isnan(frame)).astype(np.int8) for frame in frames)
    least, most, total = frames[0], frames[0], 0.0
    for frame in frames:
        # of equal values the first stays, as 0.0 and -0.0 are equal
        least = np.where((frame < least) | np.isnan(least), frame, least)
        most, total = np.fmax(most, frame), total + np.where(np.isnan(frame), 0.0, frame)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(least == most, least, total / count), count == 0


def scaled(x: np.ndarray, missing: np.ndarray, place: np.ndarray, edges: list[tuple[int, dict]]) -> tuple[np.ndarray, np.ndarray]:
    """Each value between its chunk's bounds, or those of its unit where given, and where it is NULL."""
    starts = np.flatnonzero(place == 1)
    with np.errstate(invalid="ignore", divide="ignore"):
        lo = np.fmin.reduceat(np.where(missing, np.nan, x), starts, axis=1)
        hi = np.maximum.reduceat(np.where(missing, -np.inf, x), starts, axis=1)
        for start, edge in edges:
            chunk = np.searchsorted(starts, start)
            lo[:, chunk], hi[:, chunk] = np.array(edge["lo"], dtype=float), np.array(edge["hi"], dtype=float)
        flat = (lo == hi) | (np.isnan(lo) & np.isnan(hi))
        lo, hi, flat = (np.repeat(bound, np.diff(np.r_[starts, len(place)]), axis=1) for bound in (lo, hi, flat))
        return (x - lo) / (hi - lo), missing | flat


def rolling_means(
    df: DataFrame, channels: list[str], width: int = ROLLING_WIDTH, keys: list[str] | None = None
) -> DataFrame:
    """Add ``<channel>_rollingmean_<width>`` for each channel.

    ``df`` must carry ``unit_id``, ``chunk`` and ``cycle_time``, one row per
    unit and cycle.  NULL and NaN are skipped; a frame with no value gives
    NULL.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    keys = list(keys or [UNIT])
    if width == 1:
        return _means(df, channels, width, keys, None)
    spanning = spanning_chunks(df, keys)
    halo = _halo(df.join(spanning, [*keys, CHUNK], "left_semi"), channels, width, keys)
    return _means(df, channels, width, keys, spanning.join(halo, [*keys, CHUNK]))


def _means(df: DataFrame, channels: list[str], width: int, keys: list[str], edges: DataFrame | None) -> DataFrame:
    def work(table: pa.Table, place: np.ndarray, own: list[tuple[int, dict]]) -> tuple[np.ndarray, np.ndarray]:
        return frame_means(_numbers(table, channels), place, own, width)

    return _by_chunk(df, keys, [mean_col(c, width) for c in channels], edges, work)


def minmax_per_unit(df: DataFrame, columns: list[str], suffix: str = "_norm", keys: list[str] | None = None) -> DataFrame:
    """Add ``<column><suffix> = (x - min) / (max - min)`` over the unit's
    non-NULL values; NULL when max equals min or x is NULL."""
    keys = list(keys or [UNIT])
    spanning = spanning_chunks(df, keys)
    bounds = _bounds(df.join(spanning, [*keys, CHUNK], "left_semi"), columns, keys)

    def work(table: pa.Table, place: np.ndarray, own: list[tuple[int, dict]]) -> tuple[np.ndarray, np.ndarray]:
        missing = np.stack([table.column(c).is_null().to_numpy() for c in columns])
        return scaled(_numbers(table, columns), missing, place, own)

    return _by_chunk(df, keys, [f"{c}{suffix}" for c in columns], spanning.join(bounds, keys), work)


def smooth_and_scale(
    df: DataFrame, channels: list[str], width: int = ROLLING_WIDTH, keys: list[str] | None = None
) -> DataFrame:
    """Rolling means of the channels, and their per-unit min-max scaling, in one pass."""
    if not channels:
        return df
    keys = list(keys or [UNIT])
    spanning = spanning_chunks(df, keys)
    # only units that span chunks are smoothed a second time, for their bounds
    long_histories = df.join(spanning, [*keys, CHUNK], "left_semi")
    means = [mean_col(c, width) for c in channels]
    edges = spanning.join(_halo(long_histories, channels, width, keys), [*keys, CHUNK])
    bounds = _bounds(_means(long_histories, channels, width, keys, edges), means, keys)

    def work(table: pa.Table, place: np.ndarray, own: list[tuple[int, dict]]) -> tuple[np.ndarray, np.ndarray]:
        smooth, missing = frame_means(_numbers(table, channels), place, own, width)
        norms, undefined = scaled(smooth, missing, place, own)
        return np.concatenate([smooth, norms]), np.concatenate([missing, undefined])

    return _by_chunk(df, keys, [*means, *(f"{m}_norm" for m in means)], edges.join(bounds, keys), work)


def wide_feature_columns(channels: list[str], width: int = ROLLING_WIDTH) -> list[str]:
    """Feature columns of the wide table: value, mean, scaled mean per channel."""
    out = []
    for c in channels:
        out += [c, mean_col(c, width), norm_col(c, width)]
    return out


def to_long(df: DataFrame, keys: list[str], channels: list[str], width: int = ROLLING_WIDTH) -> DataFrame:
    """One row per key and channel: ``channel, value, mean4, norm``."""
    entries = F.array(
        *[
            F.struct(
                F.lit(c).alias("channel"),
                F.col(c).cast("double").alias("value"),
                F.col(mean_col(c, width)).alias("mean4"),
                F.col(norm_col(c, width)).alias("norm"),
            )
            for c in channels
        ]
    )
    return df.select(*keys, F.inline(entries))
