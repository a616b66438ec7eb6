"""Jobs over landed log files: inventory, validation, typed ingest, truth
ingest and the end-to-end feature build from files.

Inputs are the landed lines ``(file_name, line_no, line)``: the
``log_lines`` table under ``root``, or a landing folder read with
``read_landed_folder`` by the batch entry points.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.operators.curation import CHUNK, chunk_of
from wearline.operators.features import smooth_and_scale, to_long, wide_feature_columns
from wearline.operators.labels import alarm_zone, build_side
from wearline.operators.ordering import ordered_positions
from wearline.operators.selection import channels_to_keep
from wearline.plans.feature_chain import saved_features
from wearline.plans.sql_parts import clean, long_channels, rolling_mean
from wearline.schema import CHANNELS, CYCLE, LOG_FIELDS, ROLLING_WIDTH, VARIANCE_THRESHOLD
from wearline.session import checkpoint_clustered, scratch_path
from wearline.sources.log_files import (
    GOOD_SENSOR_LINE,
    GOOD_TRUTH_LINE,
    classify_lines,
    quarantine,
    read_landed_folder,
    sensor_rows,
)
from wearline.sources.tables import Tables, saved

LOG_UNIT = ["subset", "split", "engine"]
SENSOR_COLUMNS = ["subset", "split"] + LOG_FIELDS + ["file_name", "line_no"]


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).log_lines


# -------------------------------------------------------------------- scan

def scan_delimited_text(spark: SparkSession, root: str, separator: str = " ") -> DataFrame:
    """Every landed line split on a literal separator, with all empty pieces kept.

    Joining ``fields`` with the separator gives back the line."""
    if not separator:
        raise ValueError("the separator must not be empty")
    fields = F.split("line", re.escape(separator), -1)
    return _lines(spark, root).select("file_name", "line_no", fields.alias("fields"))


SCAN_DELIMITED_TEXT_SQL = "SELECT file_name, line_no, string_split(line, ' ') AS fields FROM log_lines"


# --------------------------------------------------------------- inventory

def split_files(lines: DataFrame) -> DataFrame:
    """Data and truth files by role and subset, each test file paired with its truth file."""
    files = classify_lines(lines).where(F.col("role") != "other")
    per_file = files.groupBy("file_name", "role", "subset").agg(F.count(F.lit(1)).alias("n_lines"))
    per_subset = per_file.groupBy("subset").agg(
        F.max(F.when(F.col("role") == "test", 1).otherwise(0)).alias("_has_test"),
        F.max(F.when(F.col("role") == "truth", 1).otherwise(0)).alias("_has_truth"),
    )
    paired = F.when(F.col("role") == "test", F.col("_has_truth") == 1).otherwise(F.col("_has_test") == 1)
    return per_file.join(per_subset, "subset", "left").select("file_name", "role", "subset", "n_lines", paired.alias("paired"))


def scan_split_files(spark: SparkSession, root: str) -> DataFrame:
    """Landed data and truth files with role, subset, line count and pairing."""
    return split_files(_lines(spark, root))


_ROLE_SQL = """CASE WHEN starts_with(file_name, 'train') AND ends_with(file_name, '.txt') THEN 'train'
            WHEN starts_with(file_name, 'test') AND ends_with(file_name, '.txt') THEN 'test'
            WHEN starts_with(file_name, 'RUL') THEN 'truth' ELSE 'other' END"""
_SUBSET_SQL = """CASE WHEN role IN ('train', 'test') THEN regexp_extract(file_name, '^(train|test)_?(.*)\\.txt$', 2)
            WHEN role = 'truth' THEN regexp_extract(file_name, '^RUL_?(.*?)(\\.[^.]*)?$', 1) END"""

CLASSIFIED_SQL = f"""
WITH r AS (SELECT *, {_ROLE_SQL} AS role FROM log_lines),
s AS (SELECT *, {_SUBSET_SQL} AS subset,
             regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS text_ FROM r),
c AS (SELECT *, CASE WHEN text_ = '' THEN 0 ELSE len(regexp_split_to_array(text_, '\\s+')) END AS n_tokens FROM s),
classified AS (
  SELECT *, CASE WHEN role IN ('train', 'test') THEN
                   CASE WHEN text_ = '' THEN 'empty' WHEN n_tokens <> 26 THEN 'bad_fields'
                        WHEN NOT regexp_full_match(text_, '{GOOD_SENSOR_LINE[1:-1]}') THEN 'bad_token' ELSE 'good' END
                 WHEN role = 'truth' THEN
                   CASE WHEN text_ = '' THEN 'empty' WHEN NOT regexp_full_match(text_, '{GOOD_TRUTH_LINE[1:-1]}') THEN 'bad_token'
                        ELSE 'good' END END AS line_class
  FROM c)
"""

SCAN_SPLIT_FILES_SQL = (
    CLASSIFIED_SQL.rstrip()
    + """
, f AS (SELECT file_name, role, subset, count(*) AS n_lines FROM classified WHERE role <> 'other'
        GROUP BY file_name, role, subset),
p AS (SELECT subset, max(CASE WHEN role = 'test' THEN 1 ELSE 0 END) AS has_test,
             max(CASE WHEN role = 'truth' THEN 1 ELSE 0 END) AS has_truth FROM f GROUP BY subset)
SELECT file_name, role, subset, n_lines,
       CASE WHEN role = 'test' THEN has_truth = 1 ELSE has_test = 1 END AS paired
FROM f LEFT JOIN p USING (subset)
"""
)


def validation_report(lines: DataFrame) -> DataFrame:
    """Per landed file: line counts by class, so malformed deliveries show before ingest."""
    c = classify_lines(lines)
    per_file = c.groupBy("file_name", "role").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("_text") == "").alias("n_empty"),
        F.count_if(F.col("line_class") == "bad_fields").alias("n_bad_fields"),
        F.count_if(F.col("line_class") == "bad_token").alias("n_bad_tokens"),
    )
    good = sensor_rows(c)
    repeats = (
        good.groupBy("file_name", "engine", CYCLE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("file_name")
        .agg(F.sum(F.col("_n") - 1).alias("n_repeated"))
    )
    out = per_file.join(repeats, "file_name", "left")
    data = F.col("role").isin("train", "test")
    truth = F.col("role") == "truth"

    n_good = F.col("n_lines") - F.col("n_empty") - F.col("n_bad_fields") - F.col("n_bad_tokens")
    return out.select(
        "file_name",
        "role",
        "n_lines",
        "n_empty",
        F.when(data, F.col("n_bad_fields")).when(truth, F.lit(0)).cast("long").alias("n_bad_fields"),
        F.when(data | truth, F.col("n_bad_tokens")).alias("n_bad_tokens"),
        F.when(data, F.coalesce(F.col("n_repeated"), F.lit(0))).when(truth, F.lit(0)).cast("long").alias("n_repeated"),
        F.when(data | truth, n_good).cast("long").alias("n_good"),
    )


def log_line_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file: lines that are empty, have a wrong field count, hold
    a bad token, repeat an earlier key, or are good."""
    return validation_report(_lines(spark, root))


LOG_LINE_VALIDATION_REPORT_SQL = (
    CLASSIFIED_SQL.rstrip()
    + """
, good AS (SELECT file_name, CAST(regexp_split_to_array(text_, '\\s+')[1] AS INTEGER) AS engine,
                  CAST(regexp_split_to_array(text_, '\\s+')[2] AS INTEGER) AS cycle_time
           FROM classified WHERE role IN ('train', 'test') AND line_class = 'good'),
rep AS (SELECT file_name, sum(n - 1) AS n_repeated FROM (
          SELECT file_name, engine, cycle_time, count(*) AS n FROM good GROUP BY ALL) GROUP BY file_name),
f AS (SELECT file_name, role, count(*) AS n_lines,
             count(*) FILTER (WHERE text_ = '') AS n_empty,
             count(*) FILTER (WHERE line_class = 'bad_fields') AS n_bad_fields,
             count(*) FILTER (WHERE line_class = 'bad_token') AS n_bad_tokens
      FROM classified GROUP BY file_name, role)
SELECT file_name, role, n_lines,
       n_empty,
       CASE WHEN role IN ('train', 'test') THEN n_bad_fields WHEN role = 'truth' THEN 0 END AS n_bad_fields,
       CASE WHEN role <> 'other' THEN n_bad_tokens END AS n_bad_tokens,
       CAST(CASE WHEN role IN ('train', 'test') THEN coalesce(n_repeated, 0) WHEN role = 'truth' THEN 0 END AS BIGINT)
         AS n_repeated,
       CASE WHEN role <> 'other' THEN n_lines - n_empty - n_bad_fields - n_bad_tokens END AS n_good
FROM f LEFT JOIN rep USING (file_name)
"""
)


# ------------------------------------------------------------------ ingest

def typed_sensor_log(lines: DataFrame) -> DataFrame:
    """Typed per-cycle rows of good data lines; a repeated (subset, split,
    engine, cycle) keeps the line with the smallest line_no."""
    rows = sensor_rows(classify_lines(lines))
    key = Window.partitionBy(*LOG_UNIT, CYCLE).orderBy("line_no", "file_name")
    return rows.withColumn("_rank", F.row_number().over(key)).where("_rank = 1").select(*SENSOR_COLUMNS)


def quarantined_lines(lines: DataFrame, *roles: str) -> DataFrame:
    """Bad lines of files with these roles: file_name, line_no, line and reason."""
    return quarantine(classify_lines(lines).where(F.col("role").isin(*roles)))


def saved_sensor_log(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """The typed log, saved below ``path`` beside the quarantine of bad lines."""
    saved(quarantined_lines(lines, "train", "test"), f"{path}/quarantine", mode=mode)
    return saved(typed_sensor_log(lines), f"{path}/typed", "split", mode=mode)


def ingest_sensor_logs(spark: SparkSession, root: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Typed rows keyed by subset, split, engine and cycle from landed train and test files."""
    return saved_sensor_log(_lines(spark, root), path or scratch_path(spark, "sensor_logs"), mode)


_TYPED_SQL = (
    "SELECT subset, role AS split, "
    + ", ".join(
        f"CAST(regexp_split_to_array(text_, '\\s+')[{i + 1}] AS {'INTEGER' if i < 2 else 'DOUBLE'}) AS {n}"
        for i, n in enumerate(LOG_FIELDS)
    )
    + ", file_name, line_no FROM classified WHERE role IN ('train', 'test') AND line_class = 'good'"
)

INGEST_SENSOR_LOGS_SQL = (
    CLASSIFIED_SQL.rstrip()
    + f"""
, typed AS ({_TYPED_SQL})
SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY subset, split, engine, cycle_time ORDER BY line_no, file_name) AS rn_
  FROM typed)
WHERE rn_ = 1
"""
)


def truth_values(lines: DataFrame, order: str = "line") -> DataFrame:
    """``(subset, engine, rul)`` from truth files: non-empty lines in
    line_no order are engines 1, 2, ...; a non-integer line keeps its number
    but yields no value.

    ``order="value"`` numbers the lines by ascending value instead, which
    reproduces files whose engines were sorted by remaining life; line
    order is the only link a keyless file really has to its engines.
    """
    c = classify_lines(lines).where((F.col("role") == "truth") & (F.col("line_class") != "empty"))
    c = c.withColumn("_value", F.col("_text").try_cast("int"))
    by = ["line_no"] if order == "line" else ["_value", "line_no"]
    numbered = ordered_positions(c.select("file_name", "subset", "line_no", "line_class", "_text", "_value"), by, ["file_name"])
    return numbered.where(F.col("line_class") == "good").select(
        "subset", F.col("position").cast("int").alias("engine"), F.col("_text").try_cast("int").alias("rul")
    )


def truth_table(lines: DataFrame) -> DataFrame:
    """Truth values with whether the matching test file has that engine."""
    truth = truth_values(lines)
    tested = (
        typed_sensor_log(lines).where(F.col("split") == "test").select("subset", "engine").distinct()
        .withColumn("in_test_file", F.lit(True))
    )
    return truth.join(tested, ["subset", "engine"], "left").select(
        "subset", "engine", "rul", F.coalesce(F.col("in_test_file"), F.lit(False)).alias("in_test_file")
    )


def saved_truth(lines: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """The truth table, saved below ``path`` beside the quarantine of lines without an integer."""
    saved(quarantined_lines(lines, "truth"), f"{path}/quarantine", mode=mode)
    return saved(truth_table(lines), f"{path}/truth", mode=mode)


def ingest_rul_truth(spark: SparkSession, root: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Remaining life per (subset, engine) from keyless truth files, by line position."""
    return saved_truth(_lines(spark, root), path or scratch_path(spark, "rul_truth"), mode)


INGEST_RUL_TRUTH_SQL = (
    CLASSIFIED_SQL.rstrip()
    + f"""
, typed AS ({_TYPED_SQL}),
t AS (SELECT subset, line_class, text_,
             row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS engine
      FROM classified WHERE role = 'truth' AND line_class <> 'empty'),
tested AS (SELECT DISTINCT subset, engine FROM typed WHERE split = 'test')
SELECT t.subset, CAST(t.engine AS INTEGER) AS engine, CAST(t.text_ AS INTEGER) AS rul,
       tested.engine IS NOT NULL AS in_test_file
FROM t LEFT JOIN tested ON tested.subset = t.subset AND tested.engine = t.engine
WHERE t.line_class = 'good'
"""
)


# ---------------------------------------------------------------- features

def labelled_log(lines: DataFrame) -> DataFrame:
    """The typed log with ``rul``, ``classification`` and ``chunk``, clustered by unit and chunk.

    A unit is a (subset, split, engine)."""
    rows = typed_sensor_log(lines).withColumn(CHUNK, chunk_of(CYCLE)).repartition(*LOG_UNIT, CHUNK)
    chunks = rows.groupBy(*LOG_UNIT, CHUNK).agg(F.max(CYCLE).alias("_chunk_last"))
    life = chunks.groupBy(*LOG_UNIT).agg(F.max("_chunk_last").alias("_last"))
    truth = truth_values(lines).withColumn("split", F.lit("test")).select("subset", "split", "engine", F.col("rul").alias("_truth"))
    info = life.join(truth, LOG_UNIT, "left").select(
        *LOG_UNIT,
        F.when(F.col("split") == "train", F.col("_last")).otherwise(F.col("_truth") + F.col("_last")).alias("_life"),
    )
    chunk_info = chunks.select(*LOG_UNIT, CHUNK).join(info, LOG_UNIT)
    return (
        rows.join(build_side(chunk_info), [*LOG_UNIT, CHUNK])
        .withColumn("rul", (F.col("_life") - F.col(CYCLE)).cast("int"))
        .withColumn("classification", alarm_zone("rul"))
        .select(*LOG_UNIT, CYCLE, "rul", "classification", CHUNK, *CHANNELS)
    )


def log_feature_rows(lines: DataFrame, threshold: float = VARIANCE_THRESHOLD, width: int = ROLLING_WIDTH):
    """Labelled, pruned, smoothed and scaled rows of landed logs.

    Returns ``(wide, kept_channels, dropped_report)``."""
    labelled = checkpoint_clustered(labelled_log(lines))
    kept, dropped = channels_to_keep(labelled, CHANNELS, threshold)
    wide = smooth_and_scale(labelled, kept, width, keys=LOG_UNIT)
    return wide, kept, dropped


LOG_KEYS = [*LOG_UNIT, CYCLE, "rul", "classification"]


def saved_log_features(lines: DataFrame, path: str, fmt: str = "parquet", mode: str = "errorifexists") -> tuple[DataFrame, list[str]]:
    """The wide feature table of landed logs and its channels, saved below ``path``
    beside the dropped channels and the quarantine."""
    wide, kept, dropped = log_feature_rows(lines)
    saved(quarantined_lines(lines, "train", "test", "truth"), f"{path}/quarantine", mode=mode)
    return saved_features(wide.select(*LOG_KEYS, *wide_feature_columns(kept)), dropped, path, fmt, mode), kept


def prepare_features(
    spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """From landed log and truth files to feature rows in long form, one
    row per (subset, split, engine, cycle) and kept channel."""
    wide, kept = saved_log_features(_lines(spark, root), path or scratch_path(spark, "log_features"), fmt, mode)
    return to_long(wide, LOG_KEYS, kept)


def _prepare_features_sql() -> str:
    base = CLASSIFIED_SQL.rstrip() + f"""
, typed AS ({_TYPED_SQL}),
ing AS (SELECT * EXCLUDE (rn_) FROM (
  SELECT *, row_number() OVER (PARTITION BY subset, split, engine, cycle_time ORDER BY line_no, file_name) AS rn_
  FROM typed) WHERE rn_ = 1),
t AS (SELECT subset, line_class, text_, row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS engine
      FROM classified WHERE role = 'truth' AND line_class <> 'empty'),
truth AS (SELECT subset, CAST(engine AS INTEGER) AS engine, CAST(text_ AS INTEGER) AS rul FROM t WHERE line_class = 'good'),
life AS (SELECT subset, split, engine, max(cycle_time) AS last_ FROM ing GROUP BY ALL),
lab AS (SELECT i.*, CAST(CASE WHEN i.split = 'train' THEN l.last_ - i.cycle_time
                             ELSE tr.rul + l.last_ - i.cycle_time END AS INTEGER) AS rul
        FROM ing i JOIN life l USING (subset, split, engine)
        LEFT JOIN truth tr ON i.split = 'test' AND tr.subset = i.subset AND tr.engine = i.engine),
lab2 AS (SELECT *, CASE WHEN rul <= 30 THEN 1 ELSE 0 END AS classification FROM lab),
long_ AS ({long_channels('lab2', 'subset, split, engine, cycle_time, rul, classification')}),
var_ AS (SELECT split, channel, var_samp({clean('value')}) AS v, count({clean('value')}) AS n FROM long_ GROUP BY ALL),
flat AS (SELECT DISTINCT channel FROM var_ WHERE n < 2 OR v <= 0.05),
kept AS (SELECT * FROM long_ WHERE channel NOT IN (SELECT channel FROM flat)),
rolled AS (SELECT *, {rolling_mean('subset, split, engine, channel')} AS mean4 FROM kept),
b AS (SELECT *, min(mean4) OVER (PARTITION BY subset, split, engine, channel) AS lo_,
                max(mean4) OVER (PARTITION BY subset, split, engine, channel) AS hi_ FROM rolled)
SELECT subset, split, engine, cycle_time, rul, classification, channel, value, mean4,
       CASE WHEN hi_ = lo_ OR mean4 IS NULL THEN NULL ELSE (mean4 - lo_) / (hi_ - lo_) END AS norm
FROM b
"""
    return base


PREPARE_FEATURES_SQL = _prepare_features_sql()


# -------------------------------------------------------- batch entry points

def ingest_folder(spark: SparkSession, input_folder: str, output: str, mode: str = "errorifexists") -> None:
    """Batch entry point: landed files in ``input_folder`` to typed tables in ``output``."""
    lines = read_landed_folder(spark, input_folder)
    saved_sensor_log(lines, f"{output}/sensor_logs", mode)
    saved_truth(lines, f"{output}/rul_truth", mode)


def features_from_folder(spark: SparkSession, input_folder: str, output: str, fmt: str = "csv", mode: str = "errorifexists") -> None:
    """Batch entry point: landed files to the wide feature table of both
    splits, the dropped channels and the quarantine; CSV with a header by default."""
    saved_log_features(read_landed_folder(spark, input_folder), output, fmt, mode)
