"""Column names, roles and table schemas shared by every module."""

from __future__ import annotations

from pyspark.sql import types as T

# Operating settings and sensor channels of a reading, in logged order.
SETTINGS = ["operational_set_1", "operational_set_2", "operational_set_3"]
SENSORS = [f"sensor{i}" for i in range(1, 22)]
CHANNELS = SETTINGS + SENSORS

UNIT = "unit_id"
CYCLE = "cycle_time"

# The alarm zone: a reading is in alarm when at most this many cycles remain.
ALARM_WINDOW = 30
# Width of the rolling mean, in readings.
ROLLING_WIDTH = 4
# Channels whose sample variance is at or below this are treated as flat.
VARIANCE_THRESHOLD = 0.05

# Feature sets the models use: the smoothed, per-unit scaled channels.
REGRESSION_CHANNELS = ["sensor12", "sensor7"]
CLASSIFICATION_CHANNELS = ["sensor3", "sensor4", "sensor7", "sensor12", "sensor17"]


def mean_col(channel: str, width: int = ROLLING_WIDTH) -> str:
    """Name of the rolling-mean column of a channel."""
    return f"{channel}_rollingmean_{width}"


def norm_col(channel: str, width: int = ROLLING_WIDTH) -> str:
    """Name of the per-unit min-max scaled rolling-mean column of a channel."""
    return f"{channel}_rollingmean_{width}_norm"


_ts = T.TimestampType()
_d = T.DoubleType()

CYCLE_READINGS = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("cycle_time", T.IntegerType()),
        T.StructField("recorded_at", _ts),
        T.StructField("received_at", _ts),
    ]
    + [T.StructField(c, _d) for c in CHANNELS]
)

FLEET_UNITS = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("fleet_code", T.StringType()),
        T.StructField("batch", T.IntegerType()),
        T.StructField("split", T.StringType()),
        T.StructField("engine", T.IntegerType()),
        T.StructField("source", T.StringType()),
        T.StructField("serial_no", T.StringType()),
        T.StructField("commissioned_at", _ts),
        T.StructField("remarks", T.StringType()),
    ]
)

FLEET_CATALOG = T.StructType(
    [
        T.StructField("fleet_code", T.StringType()),
        T.StructField("site_name", T.StringType()),
        T.StructField("n_regimes", T.IntegerType()),
        T.StructField("n_fault_modes", T.IntegerType()),
        T.StructField("mean_cycle_hours", _d),
        T.StructField("description", T.StringType()),
    ]
)

RUL_TRUTH = T.StructType(
    [
        T.StructField("unit_id", T.LongType()),
        T.StructField("rul", T.IntegerType()),
        T.StructField("reported_at", _ts),
    ]
)

MODEL_SCORES = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("unit_id", T.LongType()),
        T.StructField("cycle_time", T.IntegerType()),
        T.StructField("scored_at", _ts),
        T.StructField("predicted_rul", _d),
        T.StructField("alarm_probability", _d),
        T.StructField("predicted_alarm", T.IntegerType()),
    ]
)

LOG_LINES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)

TABLES = {
    "fleet_catalog": FLEET_CATALOG,
    "fleet_units": FLEET_UNITS,
    "cycle_readings": CYCLE_READINGS,
    "log_lines": LOG_LINES,
    "rul_truth": RUL_TRUTH,
    "model_scores": MODEL_SCORES,
}

# The 26 positional fields of a landed sensor log line.
LOG_FIELDS = ["engine", "cycle_time"] + CHANNELS
