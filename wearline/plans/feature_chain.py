"""From delivered telemetry to labelled and feature rows.

The chain: current readings (records with very many copies collapsed, then one
shuffle of the readings by unit and chunk) -> labels
(joined on the same key) -> a checkpoint of the labelled rows, which cuts
lineage and lets the flat-channel decision and the features read them
without recomputation -> rolling means and per-unit scaling of the kept
channels.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import cast_columns
from wearline.operators.curation import CHUNK, chunk_of, current_readings, current_truth, registered_units
from wearline.operators.features import smooth_and_scale, to_long, wide_feature_columns
from wearline.operators.labels import label_readings, unit_chunks
from wearline.operators.selection import channels_to_keep
from wearline.schema import CHANNELS, CYCLE, ROLLING_WIDTH, UNIT, VARIANCE_THRESHOLD, mean_col, norm_col
from wearline.session import checkpoint_clustered
from wearline.sources.tables import Tables, saved

LABEL_KEYS = [UNIT, "split", CYCLE, "rul", "classification"]


def labelled_readings(spark: SparkSession, root: str, keep_chunk: bool = False) -> DataFrame:
    """Current readings of registered train and test units with ``rul`` and
    ``classification``."""
    t = Tables(spark, root)
    current = current_readings(t.cycle_readings)
    # copies and corrections move no cycle, so the chunks come from the keys as delivered
    delivered = t.cycle_readings.where(F.col(CYCLE).isNotNull()).select(UNIT, CYCLE, chunk_of().alias(CHUNK))
    labelled = label_readings(current, registered_units(t.fleet_units), current_truth(t.rul_truth), chunks=unit_chunks(delivered))
    cols = LABEL_KEYS + CHANNELS + ([CHUNK] if keep_chunk else [])
    return labelled.select(*cols)


@dataclass
class FeatureRows:
    """The wide feature rows and how they were chosen."""

    wide: DataFrame
    kept: list[str]
    dropped: DataFrame
    width: int
    labelled: DataFrame | None = None

    @property
    def feature_columns(self) -> list[str]:
        return wide_feature_columns(self.kept, self.width)

    def table(self) -> DataFrame:
        """Keys, labels and ``<f>``, ``<f>_rollingmean_<w>``,
        ``<f>_rollingmean_<w>_norm`` per kept channel."""
        return self.wide.select(*LABEL_KEYS, *self.feature_columns)

    def with_columns(self, columns: list[str]) -> DataFrame:
        """Keys, labels and the given feature columns.  Only their channels are smoothed."""
        wide, w = self.wide, self.width
        if self.labelled is not None:
            channels = [c for c in self.kept if {c, mean_col(c, w), norm_col(c, w)} & set(columns)]
            wide = smooth_and_scale(self.labelled.select(*LABEL_KEYS, CHUNK, *channels), channels, w)
        return wide.select(*LABEL_KEYS, *columns)

    def long(self) -> DataFrame:
        """One row per reading and kept channel: value, mean4, norm."""
        return to_long(self.wide, LABEL_KEYS, self.kept, self.width)


def feature_rows(
    spark: SparkSession,
    root: str,
    threshold: float = VARIANCE_THRESHOLD,
    width: int = ROLLING_WIDTH,
    channels: list[str] = CHANNELS,
) -> FeatureRows:
    """Labelled readings, flat channels pruned across both splits, rolling
    means and per-unit scaling of the rest.

    A job that uses only some ``channels`` names them.  Each channel is judged by itself, so
    the others need not be shuffled and kept for it."""
    labelled = checkpoint_clustered(labelled_readings(spark, root, keep_chunk=True).select(*LABEL_KEYS, CHUNK, *channels))
    kept, dropped = channels_to_keep(labelled, channels, threshold)
    wide = smooth_and_scale(labelled, kept, width)
    return FeatureRows(wide=wide, kept=kept, dropped=dropped, width=width, labelled=labelled)


def saved_features(table: DataFrame, dropped: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """The wide feature table of both splits, saved with one schema as ``features``
    below ``path``, beside ``dropped_channels`` with each split's variance."""
    saved(dropped, f"{path}/dropped_channels", mode=mode)
    return saved(table, f"{path}/features", "split", fmt=fmt, mode=mode)


def read_features(spark: SparkSession, path: str, fmt: str = "parquet") -> FeatureRows:
    """The features that ``saved_features`` left below ``path``, ready for training.

    The types of CSV columns are inferred, which reads the files once more."""
    options = {"header": True, "inferSchema": True} if fmt == "csv" else {}
    wide = spark.read.format(fmt).options(**options).load(f"{path}/features")
    kept = [c for c in CHANNELS if norm_col(c) in wide.columns]
    # a column without any value is inferred as text
    wide = cast_columns(wide, double_cols=wide_feature_columns(kept))
    return FeatureRows(wide, kept, spark.read.parquet(f"{path}/dropped_channels"), ROLLING_WIDTH)


def sensor4_alarm_onset(features: FeatureRows) -> DataFrame:
    """Per unit with alarm rows: first alarm cycle, number of alarm rows and
    the mean scaled, smoothed sensor4 over them."""
    s4 = norm_col("sensor4", features.width)
    wide = features.with_columns([s4] if "sensor4" in features.kept else []).where(F.col("classification") == 1)
    level = F.col(s4) if "sensor4" in features.kept else F.lit(None).cast("double")
    return wide.groupBy(UNIT).agg(
        F.first("split").alias("split"),
        F.min(CYCLE).alias("first_alarm_cycle"),
        F.count(F.lit(1)).alias("n_alarm_rows"),
        F.avg(level).alias("mean_sensor4_norm"),
    )
