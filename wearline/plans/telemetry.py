"""Jobs over the delivered telemetry: labels, features and table profiles.

Every job takes ``(spark, root)``, where ``root`` holds the delivered
tables, and returns a DataFrame.  Module constants ending in ``_SQL`` state
the same results in plain SQL over the delivered tables; the tests run
them in DuckDB against the Spark jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code, split_name
from wearline.operators.curation import current_readings, current_truth, registered_units
from wearline.operators.features import to_long
from wearline.operators.labels import attach_unit_info, judged_lives
from wearline.operators.labels import label_readings as with_labels
from wearline.operators.ordering import ordered_positions
from wearline.operators.profile import describe_columns as describe
from wearline.operators.profile import equal_width_histogram
from wearline.operators.profile import missing_counts as missing
from wearline.operators.selection import channel_variances, channels_to_keep, correlation_matrix as corr_matrix
from wearline.operators.selection import low_variance, target_correlations as target_corr, top_correlated
from wearline.plans.feature_chain import (
    LABEL_KEYS,
    feature_rows,
    labelled_readings,
    saved_features,
    sensor4_alarm_onset,
)
from wearline.plans.sql_parts import CURRENT_READINGS, CURRENT_TRUTH, FEATURES_LONG, LABELLED, clean, long_channels
from wearline.schema import CHANNELS, CYCLE, TABLES, UNIT, VARIANCE_THRESHOLD, mean_col, norm_col
from wearline.session import checkpoint_clustered, scratch_path
from wearline.sources.tables import Tables, saved

READING_COLUMNS = list(TABLES["cycle_readings"].fieldNames())
ENDURANCE_UNIT = 7700000000000001


def _current(spark: SparkSession, root: str) -> DataFrame:
    return current_readings(Tables(spark, root).cycle_readings, keep_chunk=False)


# ---------------------------------------------------------------- labels

LABELLED_READINGS_SQL = LABELLED


def label_readings(spark: SparkSession, root: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """Current readings of registered train and test units with remaining
    useful life and alarm zone, saved as a table partitioned by split."""
    return saved(labelled_readings(spark, root), path or scratch_path(spark, "labelled_readings"), "split", mode=mode)


def unit_total_life(spark: SparkSession, root: str) -> DataFrame:
    """For each unit with a truth value: last observed cycle and total life."""
    t = Tables(spark, root)
    truth = current_truth(t.rul_truth).select(UNIT, F.col("rul").alias("truth_rul"))
    readings = t.cycle_readings.where(F.col(CYCLE).isNotNull())
    last = readings.groupBy(UNIT).agg(F.max(CYCLE).alias("last_cycle"))
    return truth.join(last, UNIT, "left").select(
        UNIT, "truth_rul", "last_cycle", (F.col("truth_rul") + F.col("last_cycle")).cast("int").alias("total_life")
    )


UNIT_TOTAL_LIFE_SQL = f"""
WITH truth AS ({CURRENT_TRUTH}),
life AS (SELECT unit_id, max(cycle_time) AS last_cycle FROM cycle_readings
         WHERE cycle_time IS NOT NULL GROUP BY unit_id)
SELECT t.unit_id, t.rul AS truth_rul, l.last_cycle, CAST(t.rul + l.last_cycle AS INTEGER) AS total_life
FROM truth t LEFT JOIN life l USING (unit_id)
"""


# -------------------------------------------------------------- features

def prepare_features_telemetry(
    spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Feature rows in long form: one row per labelled reading and kept
    channel with the raw value, its 4-reading mean and the per-unit scaled
    mean.  They come from the wide feature table, which is saved first."""
    features = feature_rows(spark, root)
    wide = saved_features(features.table(), features.dropped, path or scratch_path(spark, "features"), fmt, mode)
    return to_long(wide, LABEL_KEYS, features.kept, features.width)


FEATURE_ROWS_SQL = FEATURES_LONG


def export_feature_table(
    spark: SparkSession, root: str, path: str | None = None, fmt: str = "parquet", mode: str = "errorifexists"
) -> DataFrame:
    """Write the wide feature table of both splits with one schema and
    return it as read back from storage."""
    features = feature_rows(spark, root)
    return saved_features(features.table(), features.dropped, path or scratch_path(spark, "feature_table"), fmt, mode)


def alarm_onset_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Per unit: first alarm cycle, alarm rows and the mean scaled sensor4 there."""
    return sensor4_alarm_onset(feature_rows(spark, root))


ALARM_ONSET_SQL = f"""
WITH f AS ({FEATURES_LONG}),
lab AS ({LABELLED}),
alarm AS (SELECT unit_id, any_value(split) AS split, CAST(min(cycle_time) AS INTEGER) AS first_alarm_cycle,
                 count(*) AS n_alarm_rows
          FROM lab WHERE classification = 1 GROUP BY unit_id),
s4 AS (SELECT unit_id, avg(norm) AS mean_sensor4_norm FROM f
       WHERE classification = 1 AND channel = 'sensor4' GROUP BY unit_id)
SELECT a.unit_id, a.split, a.first_alarm_cycle, a.n_alarm_rows, s4.mean_sensor4_norm
FROM alarm a LEFT JOIN s4 USING (unit_id)
"""


def unit_sensor_series(spark: SparkSession, root: str, unit: int = ENDURANCE_UNIT) -> DataFrame:
    """One unit's series of every channel by cycle: raw value, smoothed and
    scaled (both NULL for pruned channels)."""
    features = feature_rows(spark, root)
    wide = features.wide.where(F.col(UNIT) == unit)
    entries = []
    for c in CHANNELS:
        kept = c in features.kept
        entries.append(
            F.struct(
                F.lit(c).alias("channel"),
                F.col(c).alias("value"),
                (F.col(mean_col(c)) if kept else F.lit(None).cast("double")).alias("mean4"),
                (F.col(norm_col(c)) if kept else F.lit(None).cast("double")).alias("norm"),
            )
        )
    return wide.select(UNIT, CYCLE, F.inline(F.array(*entries)))


def unit_sensor_series_sql(unit: int = ENDURANCE_UNIT) -> str:
    return f"""
WITH lab AS ({LABELLED}),
f AS ({FEATURES_LONG}),
long_ AS ({_long_sql('lab')})
SELECT l.unit_id, l.cycle_time, l.channel, l.value, f.mean4, f.norm
FROM long_ l LEFT JOIN f ON f.unit_id = l.unit_id AND f.cycle_time = l.cycle_time AND f.channel = l.channel
WHERE l.unit_id = {unit}
"""


def _long_sql(source: str) -> str:
    return long_channels(source, "unit_id, cycle_time")


# -------------------------------------------------------------- profiles

def table_shape(spark: SparkSession, root: str) -> DataFrame:
    """Row and column count of each delivered table."""
    t = Tables(spark, root)
    parts = [
        getattr(t, name).agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(len(TABLES[name].fields)).alias("n_columns")
        )
        for name in TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


TABLE_SHAPE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS table_name, count(*) AS n_rows, CAST({len(schema.fields)} AS INTEGER) AS n_columns FROM {name}"
    for name, schema in TABLES.items()
)


def describe_columns(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample standard deviation, minimum and maximum of the
    cycle and every channel over current readings."""
    return describe(_current(spark, root), [CYCLE] + CHANNELS)


DESCRIBE_COLUMNS_SQL = f"WITH cur AS ({CURRENT_READINGS})\n" + "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count(v) AS n, avg(v) AS mean,
       CASE WHEN count(v) >= 2 THEN stddev_samp(v) END AS stddev, min(v) AS min, max(v) AS max
FROM (SELECT CAST({clean(c) if c != CYCLE else c} AS DOUBLE) AS v FROM cur)"""
    for c in [CYCLE] + CHANNELS
)


def missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """Missing values (NULL, or NaN for doubles) per column of the readings as delivered."""
    return missing(Tables(spark, root).cycle_readings)


MISSING_COUNTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{f.name}' AS column_name,
       count(*) FILTER (WHERE {f.name} IS NULL{' OR isnan(' + f.name + ')' if f.dataType.typeName() == 'double' else ''}) AS n_missing,
       count(*) AS n_rows FROM cycle_readings"""
    for f in TABLES["cycle_readings"].fields
)


def rows_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """Distinct observed cycles per unit."""
    readings = Tables(spark, root).cycle_readings.where(F.col(CYCLE).isNotNull())
    keys = readings.select(UNIT, CYCLE).distinct()
    return keys.groupBy(UNIT).agg(F.count(F.lit(1)).alias("n_readings"))


ROWS_PER_UNIT_SQL = """
SELECT unit_id, count(DISTINCT cycle_time) AS n_readings FROM cycle_readings
WHERE cycle_time IS NOT NULL GROUP BY unit_id
"""


def last_cycle_per_unit(spark: SparkSession, root: str) -> DataFrame:
    """First and last observed cycle of each unit, in numeric order."""
    readings = Tables(spark, root).cycle_readings.where(F.col(CYCLE).isNotNull())
    return readings.groupBy(UNIT).agg(F.min(CYCLE).alias("first_cycle"), F.max(CYCLE).alias("last_cycle"))


LAST_CYCLE_PER_UNIT_SQL = """
SELECT unit_id, min(cycle_time) AS first_cycle, max(cycle_time) AS last_cycle FROM cycle_readings
WHERE cycle_time IS NOT NULL GROUP BY unit_id
"""


def distinct_units(spark: SparkSession, root: str) -> DataFrame:
    """Units that have readings, with their registered fleet and split."""
    t = Tables(spark, root)
    units = t.fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet_code"), split_name("split").alias("split"))
    return t.cycle_readings.select(UNIT).distinct().join(units, UNIT, "left")


DISTINCT_UNITS_SQL = """
SELECT r.unit_id, upper(trim(u.fleet_code)) AS fleet_code, lower(trim(u.split)) AS split
FROM (SELECT DISTINCT unit_id FROM cycle_readings) r LEFT JOIN fleet_units u USING (unit_id)
"""


def class_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows per alarm class in each split, both classes always listed."""
    lab = labelled_readings(spark, root)
    per = lab.groupBy("split").agg(
        F.count(F.lit(1)).alias("_total"),
        F.count_if(F.col("classification") == 0).alias("_c0"),
        F.count_if(F.col("classification") == 1).alias("_c1"),
    )
    entries = F.array(
        F.struct(F.lit(0).alias("classification"), F.col("_c0").alias("n_rows")),
        F.struct(F.lit(1).alias("classification"), F.col("_c1").alias("n_rows")),
    )
    return per.select("split", F.inline(entries), "_total").select(
        "split", "classification", "n_rows", (F.col("n_rows") / F.col("_total")).alias("share")
    )


CLASS_BALANCE_SQL = f"""
WITH lab AS ({LABELLED}),
per AS (SELECT split, count(*) AS total, count(*) FILTER (WHERE classification = 0) AS c0,
               count(*) FILTER (WHERE classification = 1) AS c1 FROM lab GROUP BY split)
SELECT split, 0 AS classification, c0 AS n_rows, c0 / total AS share FROM per
UNION ALL
SELECT split, 1 AS classification, c1 AS n_rows, c1 / total AS share FROM per
"""


def cycle_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20 equal-width bins of the cycle numbers of labelled train readings."""
    lab = labelled_readings(spark, root).where(F.col("split") == "train")
    return equal_width_histogram(lab.select(CYCLE), CYCLE, 20, "n")


def life_histogram(spark: SparkSession, root: str) -> DataFrame:
    """20 equal-width bins of the lives of registered train units."""
    t = Tables(spark, root)
    train = t.fleet_units.where(split_name("split") == "train").select(UNIT)
    life = (
        t.cycle_readings.where(F.col(CYCLE).isNotNull())
        .groupBy(UNIT)
        .agg(F.max(CYCLE).alias("life"))
        .join(train, UNIT, "left_semi")
    )
    return equal_width_histogram(life, "life", 20, "n_units")


def _histogram_sql(values: str, count_name: str, bins: int = 20) -> str:
    return f"""
WITH v AS ({values}),
b0 AS (SELECT min(x) AS lo0, max(x) AS hi0 FROM v),
b AS (SELECT CASE WHEN hi0 = lo0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN hi0 = lo0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM b0 WHERE lo0 IS NOT NULL),
w AS (SELECT lo, (hi - lo) / {bins} AS w FROM b),
g AS (SELECT x, lo, w, CAST(floor((x - lo) / w) AS INTEGER) AS guess FROM v, w WHERE x IS NOT NULL),
f AS (SELECT least(greatest(CASE WHEN x < lo + guess * w THEN guess - 1
                                 WHEN x >= lo + (guess + 1) * w THEN guess + 1 ELSE guess END, 0), {bins - 1}) AS bin
      FROM g),
c AS (SELECT bin, count(*) AS n FROM f GROUP BY bin),
grid AS (SELECT CAST(range AS INTEGER) AS bin FROM range({bins}))
SELECT grid.bin, w.lo + grid.bin * w.w AS lower, w.lo + (grid.bin + 1) * w.w AS upper,
       coalesce(c.n, 0) AS {count_name}
FROM grid CROSS JOIN w LEFT JOIN c USING (bin)
"""


CYCLE_HISTOGRAM_SQL = _histogram_sql(
    f"SELECT CAST(cycle_time AS DOUBLE) AS x FROM ({LABELLED}) WHERE split = 'train'", "n"
)
LIFE_HISTOGRAM_SQL = _histogram_sql(
    """SELECT CAST(max(cycle_time) AS DOUBLE) AS x FROM cycle_readings
       WHERE cycle_time IS NOT NULL AND unit_id IN
             (SELECT unit_id FROM fleet_units WHERE lower(trim(split)) = 'train')
       GROUP BY unit_id""",
    "n_units",
)


def low_variance_report(spark: SparkSession, root: str) -> DataFrame:
    """Per split, channels with sample variance at most 0.05 or undefined."""
    lab = labelled_readings(spark, root)
    return low_variance(channel_variances(lab, CHANNELS)).select("split", "channel", "variance")


def drop_low_variance(spark: SparkSession, root: str, threshold: float = VARIANCE_THRESHOLD, path: str | None = None) -> DataFrame:
    """The labelled train readings without their nearly constant channels, in long form.

    Only train rows decide.  The dropped channels and their variances are saved as
    ``dropped_channels`` below ``path``."""
    train = checkpoint_clustered(labelled_readings(spark, root).where(F.col("split") == "train"))
    kept, dropped = channels_to_keep(train, CHANNELS, threshold)
    saved(dropped, f"{path or scratch_path(spark, 'low_variance')}/dropped_channels")
    keys = [UNIT, CYCLE, "rul", "classification"]
    if not kept or train.isEmpty():
        return spark.createDataFrame([], f"{UNIT} long, {CYCLE} int, rul int, classification int, channel string, value double")
    return train.select(*keys, F.inline(F.array(*(F.struct(F.lit(c).alias("channel"), F.col(c).alias("value")) for c in kept))))


DROP_LOW_VARIANCE_SQL = f"""
WITH lab AS ({LABELLED}),
train AS ({long_channels("(SELECT * FROM lab WHERE split = 'train')", 'unit_id, cycle_time, rul, classification')}),
flat AS (SELECT channel FROM train GROUP BY channel
         HAVING count({clean('value')}) < 2 OR var_samp({clean('value')}) <= 0.05)
SELECT * FROM train WHERE channel NOT IN (SELECT channel FROM flat)
"""


def _variance_sql(source: str, group: str, extra: str = "") -> str:
    return f"""
SELECT {group}, channel, v AS variance{extra} FROM (
  SELECT {group}, channel, CASE WHEN count(x) >= 2 THEN var_samp(x) END AS v, count(x) AS n_values
  FROM (SELECT {group}, channel, {clean('value')} AS x FROM ({source}))
  GROUP BY {group}, channel)
WHERE v IS NULL OR v <= 0.05
"""


def _long_with(source: str, keys: str) -> str:
    return long_channels(f"({source})", keys)


LOW_VARIANCE_REPORT_SQL = _variance_sql(_long_with(LABELLED, "split"), "split")


def low_variance_by_fleet(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet, channels whose variance over current readings is at most
    0.05 or undefined, with the number of present values."""
    t = Tables(spark, root)
    units = t.fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet"))
    cur = attach_unit_info(current_readings(t.cycle_readings), units)
    return low_variance(channel_variances(cur, CHANNELS, "fleet")).select("fleet", "channel", "variance", "n_values")


LOW_VARIANCE_BY_FLEET_SQL = _variance_sql(
    _long_with(
        f"SELECT upper(trim(u.fleet_code)) AS fleet, c.* FROM ({CURRENT_READINGS}) c JOIN fleet_units u USING (unit_id)",
        "fleet",
    ),
    "fleet",
    ", n_values",
)


def _correlation_inputs(spark: SparkSession, root: str):
    features = feature_rows(spark, root)
    variables = ["rul"] + features.feature_columns
    return features, variables


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Per split, Pearson correlation of every pair of remaining life and
    raw, smoothed and scaled features, over rows where both are present."""
    features, variables = _correlation_inputs(spark, root)
    return corr_matrix(features.wide, variables, shifts=_level_shifts(features))


def _level_shifts(features) -> dict:
    """Per split, the level of each variable taken from the labelled rows:
    a channel's mean for its raw and smoothed columns, 0.5 for its scaled
    column.  One small aggregate over the materialised labels."""
    cols = ["rul"] + features.kept
    means = features.labelled.groupBy("split").agg(
        *[F.avg(F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))).alias(c) for c in cols]
    ).collect()
    shifts = {}
    for r in means:
        shifts[(r["split"], "rul")] = r["rul"]
        for c in features.kept:
            shifts[(r["split"], c)] = r[c]
            shifts[(r["split"], mean_col(c))] = r[c]
            shifts[(r["split"], norm_col(c))] = 0.5
    return shifts


def target_correlations(spark: SparkSession, root: str) -> DataFrame:
    """Per split, each feature's correlation with remaining life, ranked ascending."""
    features, variables = _correlation_inputs(spark, root)
    return target_corr(features.wide, "rul", variables[1:], shifts=_level_shifts(features))


def top_correlated_features(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Per split, the five most positively and most negatively correlated features."""
    return top_correlated(target_correlations(spark, root), k)


def _feature_wide_sql() -> str:
    return f"""
SELECT unit_id, split, cycle_time, rul, channel, value, mean4, norm FROM ({FEATURES_LONG})
"""


TARGET_CORRELATIONS_SQL = f"""
WITH f AS ({_feature_wide_sql()}),
vars AS (
  SELECT split, rul, channel AS variable, {clean('value')} AS x FROM f
  UNION ALL SELECT split, rul, channel || '_rollingmean_4', mean4 FROM f
  UNION ALL SELECT split, rul, channel || '_rollingmean_4_norm', norm FROM f),
c AS (
  SELECT split, variable,
         CASE WHEN count(*) FILTER (WHERE x IS NOT NULL AND rul IS NOT NULL) >= 2
              THEN covar_samp(x, rul) / nullif(
                   stddev_samp(CASE WHEN rul IS NOT NULL THEN x END)
                 * stddev_samp(CASE WHEN x IS NOT NULL THEN rul END), 0) END AS corr
  FROM vars GROUP BY split, variable)
SELECT split, variable, corr,
       CAST(CASE WHEN corr IS NOT NULL THEN row_number() OVER (PARTITION BY split, corr IS NULL ORDER BY corr, variable) END
            AS INTEGER) AS rank
FROM c
"""

TOP_CORRELATED_FEATURES_SQL = f"""
WITH t AS ({TARGET_CORRELATIONS_SQL}),
r AS (SELECT split, variable, corr,
             row_number() OVER (PARTITION BY split ORDER BY corr DESC, variable) AS hi,
             row_number() OVER (PARTITION BY split ORDER BY corr ASC, variable) AS lo
      FROM t WHERE corr IS NOT NULL)
SELECT split, 'highest' AS direction, CAST(hi AS INTEGER) AS position, variable, corr FROM r WHERE hi <= 5
UNION ALL
SELECT split, 'lowest' AS direction, CAST(lo AS INTEGER) AS position, variable, corr FROM r WHERE lo <= 5
"""


def filter_unit(spark: SparkSession, root: str, unit: int = ENDURANCE_UNIT) -> DataFrame:
    """All current readings of one unit."""
    readings = Tables(spark, root).cycle_readings.where(F.col(UNIT) == unit)
    return current_readings(readings, keep_chunk=False).select(*READING_COLUMNS)


def filter_unit_sql(unit: int = ENDURANCE_UNIT) -> str:
    return f"SELECT * FROM ({CURRENT_READINGS}) WHERE unit_id = {unit}"


def first_units(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n smallest test units that have a labelled row with known remaining life."""
    t = Tables(spark, root)
    lives = judged_lives(t.cycle_readings, registered_units(t.fleet_units), current_truth(t.rul_truth))
    top = lives.select(UNIT).orderBy(UNIT).limit(n)
    return top.select(F.row_number().over(Window.orderBy(UNIT)).cast("int").alias("position"), UNIT)


def first_units_sql(n: int = 10) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY unit_id) AS INTEGER) AS position, unit_id FROM (
  SELECT DISTINCT unit_id FROM ({LABELLED}) WHERE split = 'test' AND rul IS NOT NULL
  ORDER BY unit_id LIMIT {n})
"""


def filter_unit_cohort(spark: SparkSession, root: str, cohort: list[int] | None = None) -> DataFrame:
    """Labelled readings of an evaluation cohort (default: ``first_units``).

    The cohort's readings are picked first, and only these are cleaned and labelled."""
    t = Tables(spark, root)
    if cohort is None:
        ids = first_units(spark, root).select(UNIT)
    else:
        ids = spark.createDataFrame([(int(u),) for u in set(cohort)], f"{UNIT} long")
    current = current_readings(t.cycle_readings.join(ids, UNIT, "left_semi"))
    labelled = with_labels(current, registered_units(t.fleet_units), current_truth(t.rul_truth))
    return labelled.select(UNIT, "split", CYCLE, "rul", "classification")


FILTER_UNIT_COHORT_SQL = f"""
WITH lab AS ({LABELLED})
SELECT unit_id, split, cycle_time, rul, classification FROM lab
WHERE unit_id IN (SELECT unit_id FROM ({first_units_sql()}))
"""


def sort_unit_cycle(spark: SparkSession, root: str) -> DataFrame:
    """Current readings in unit, then cycle order, with consecutive positions."""
    cur = _current(spark, root).select(UNIT, CYCLE, "reading_id")
    return ordered_positions(cur, [UNIT, CYCLE]).select("position", UNIT, CYCLE, "reading_id")


SORT_UNIT_CYCLE_SQL = f"""
SELECT row_number() OVER (ORDER BY unit_id, cycle_time) AS position, unit_id, cycle_time, reading_id
FROM ({CURRENT_READINGS})
"""


def head_rows(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first n current readings in unit and cycle order.

    Their keys are found on two columns; only their deliveries are then read whole."""
    readings = Tables(spark, root).cycle_readings
    first = readings.where(F.col(CYCLE).isNotNull()).select(UNIT, CYCLE).distinct().orderBy(UNIT, CYCLE).limit(n)
    deliveries = readings.join(first, [UNIT, CYCLE], "left_semi")
    return current_readings(deliveries, keep_chunk=False).select(*READING_COLUMNS).orderBy(UNIT, CYCLE)


def head_rows_sql(n: int = 20) -> str:
    return f"SELECT * FROM ({CURRENT_READINGS}) ORDER BY unit_id, cycle_time LIMIT {n}"


def sql_over_view(
    spark: SparkSession,
    root: str,
    query: str = "SELECT unit_id, count(*) AS n_rows, max(cycle_time) AS last_cycle "
    "FROM readings WHERE cycle_time IS NOT NULL GROUP BY unit_id",
    view: str = "readings",
) -> DataFrame:
    """Register the delivered readings as a temporary view and run caller
    SQL over it; the result stays a distributed DataFrame."""
    Tables(spark, root).cycle_readings.createOrReplaceTempView(view)
    return spark.sql(query)


SQL_OVER_VIEW_SQL = """
SELECT unit_id, count(*) AS n_rows, max(cycle_time) AS last_cycle
FROM cycle_readings WHERE cycle_time IS NOT NULL GROUP BY unit_id
"""


def fleet_life_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per catalogued fleet: run-to-failure units and the spread of their lives."""
    t = Tables(spark, root)
    units = t.fleet_units.where(split_name("split") == "train").select(UNIT, fleet_code("fleet_code").alias("fleet"))
    lives = (
        t.cycle_readings.where(F.col(CYCLE).isNotNull()).groupBy(UNIT).agg(F.max(CYCLE).alias("life")).join(units, UNIT)
    )
    per_fleet = lives.groupBy("fleet").agg(
        F.count(F.lit(1)).alias("n_units"),
        F.min("life").alias("min_life"),
        F.max("life").alias("max_life"),
        F.avg("life").alias("mean_life"),
    )
    catalog = t.fleet_catalog.select("fleet_code")
    return catalog.join(per_fleet, catalog.fleet_code == per_fleet.fleet, "left").select(
        "fleet_code",
        F.coalesce(F.col("n_units"), F.lit(0)).cast("long").alias("n_units"),
        "min_life",
        "max_life",
        "mean_life",
    )


FLEET_LIFE_SUMMARY_SQL = """
WITH lives AS (
  SELECT upper(trim(u.fleet_code)) AS fleet, max(r.cycle_time) AS life
  FROM cycle_readings r JOIN fleet_units u USING (unit_id)
  WHERE r.cycle_time IS NOT NULL AND lower(trim(u.split)) = 'train'
  GROUP BY r.unit_id, upper(trim(u.fleet_code))),
per AS (SELECT fleet, count(*) AS n_units, min(life) AS min_life, max(life) AS max_life,
               avg(life) AS mean_life FROM lives GROUP BY fleet)
SELECT c.fleet_code, coalesce(p.n_units, 0) AS n_units, p.min_life, p.max_life, p.mean_life
FROM fleet_catalog c LEFT JOIN per p ON p.fleet = c.fleet_code
"""


def readings_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per fleet: repeated rows, corrected keys, missing cycles, missing
    channel values and late arrivals of the delivered readings.

    Everything is first aggregated per unit (map-side combined), and only
    the per-unit table meets ``fleet_units``, so a unit with a huge history
    costs no skewed join.
    """
    t = Tables(spark, root)
    readings = t.cycle_readings
    per_unit_rows = readings.groupBy(UNIT).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col(CYCLE).isNull()).alias("n_null_cycle")
    )
    missing_cells = sum(
        (F.when(F.col(c).isNull() | F.isnan(F.col(c)), 1).otherwise(0) for c in CHANNELS), F.lit(0)
    )
    records = readings.dropDuplicates(["reading_id"])
    per_unit_records = records.groupBy(UNIT).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.sum(missing_cells).alias("n_missing_cells"),
        F.count_if(F.col("received_at") > F.col("recorded_at") + F.expr("INTERVAL 1 HOUR")).alias("n_late"),
    )
    per_unit_corrected = (
        records.where(F.col(CYCLE).isNotNull())
        .groupBy(UNIT, CYCLE)
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .groupBy(UNIT)
        .agg(F.count(F.lit(1)).alias("n_corrected_keys"))
    )
    units = t.fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet"))
    per_unit = (
        per_unit_rows.join(per_unit_records, UNIT, "left")
        .join(per_unit_corrected, UNIT, "left")
        .join(units, UNIT, "left")
    )
    return per_unit.groupBy("fleet").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.col("n_rows") - F.col("n_records")).alias("n_repeat_rows"),
        F.coalesce(F.sum("n_corrected_keys"), F.lit(0)).cast("long").alias("n_corrected_keys"),
        F.sum("n_null_cycle").alias("n_null_cycle"),
        F.coalesce(F.sum("n_missing_cells"), F.lit(0)).cast("long").alias("n_missing_cells"),
        F.sum("n_late").alias("n_late"),
    ).select(
        "fleet",
        F.col("n_rows").cast("long"),
        F.col("n_repeat_rows").cast("long"),
        "n_corrected_keys",
        F.col("n_null_cycle").cast("long"),
        "n_missing_cells",
        F.col("n_late").cast("long"),
    )


READINGS_QUALITY_REPORT_SQL = f"""
WITH r AS (SELECT upper(trim(u.fleet_code)) AS fleet, c.* FROM cycle_readings c LEFT JOIN fleet_units u USING (unit_id)),
rec AS (SELECT DISTINCT ON (reading_id) * FROM r),
rows_ AS (SELECT fleet, count(*) AS n_rows, count(*) FILTER (WHERE cycle_time IS NULL) AS n_null_cycle
          FROM r GROUP BY fleet),
per AS (SELECT fleet, count(*) AS n_records,
               sum({' + '.join(f'CASE WHEN {c} IS NULL OR isnan({c}) THEN 1 ELSE 0 END' for c in CHANNELS)}) AS n_missing_cells,
               count(*) FILTER (WHERE received_at > recorded_at + INTERVAL 1 HOUR) AS n_late
        FROM rec GROUP BY fleet),
corr_ AS (SELECT fleet, count(*) AS n_corrected_keys FROM (
            SELECT fleet, unit_id, cycle_time FROM rec WHERE cycle_time IS NOT NULL
            GROUP BY fleet, unit_id, cycle_time HAVING count(*) > 1) GROUP BY fleet)
SELECT rows_.fleet, n_rows, n_rows - n_records AS n_repeat_rows, coalesce(n_corrected_keys, 0) AS n_corrected_keys,
       n_null_cycle, CAST(coalesce(n_missing_cells, 0) AS BIGINT) AS n_missing_cells, n_late
FROM rows_ LEFT JOIN per ON per.fleet IS NOT DISTINCT FROM rows_.fleet
LEFT JOIN corr_ ON corr_.fleet IS NOT DISTINCT FROM rows_.fleet
"""


_DELAY_BUCKETS = [(1, "under_1m"), (2, "1m_to_1h"), (3, "1h_to_1d"), (4, "over_1d")]


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of arrival delay over distinct records, in four buckets."""
    records = Tables(spark, root).cycle_readings.select("reading_id", "recorded_at", "received_at")
    records = records.dropDuplicates(["reading_id"])
    delay = F.unix_micros(F.col("received_at")) - F.unix_micros(F.col("recorded_at"))
    minute, hour, day = 60_000_000, 3_600_000_000, 86_400_000_000
    bucket = F.when(delay < minute, 1).when(delay < hour, 2).when(delay < day, 3).otherwise(4)
    counts = records.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("n"))
    grid = spark.createDataFrame(_DELAY_BUCKETS, "bucket int, label string")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    upto = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)
    joined = grid.join(counts, "bucket", "left").select(
        "bucket", "label", F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_readings")
    )
    total = F.sum("n_readings").over(everything)
    return joined.select(
        "bucket",
        "label",
        "n_readings",
        F.try_divide(F.col("n_readings"), total).alias("share"),
        F.try_divide(F.sum("n_readings").over(upto), total).alias("cum_share"),
    )


LATE_ARRIVAL_PROFILE_SQL = """
WITH rec AS (SELECT DISTINCT ON (reading_id) reading_id, recorded_at, received_at FROM cycle_readings),
d AS (SELECT CASE WHEN received_at - recorded_at < INTERVAL 1 MINUTE THEN 1
                  WHEN received_at - recorded_at < INTERVAL 1 HOUR THEN 2
                  WHEN received_at - recorded_at < INTERVAL 1 DAY THEN 3 ELSE 4 END AS bucket FROM rec),
c AS (SELECT bucket, count(*) AS n FROM d GROUP BY bucket),
g AS (SELECT * FROM (VALUES (1, 'under_1m'), (2, '1m_to_1h'), (3, '1h_to_1d'), (4, 'over_1d')) t(bucket, label)),
j AS (SELECT g.bucket, g.label, coalesce(c.n, 0) AS n_readings FROM g LEFT JOIN c USING (bucket))
SELECT CAST(bucket AS INTEGER) AS bucket, label, n_readings,
       n_readings / sum(n_readings) OVER () AS share,
       sum(n_readings) OVER (ORDER BY bucket) / sum(n_readings) OVER () AS cum_share
FROM j
"""


CORRELATION_MATRIX_SQL = f"""
WITH f AS ({_feature_wide_sql()}),
vars AS (
  SELECT DISTINCT split, unit_id, cycle_time, 'rul' AS variable, CAST(rul AS DOUBLE) AS x FROM f
  UNION ALL SELECT split, unit_id, cycle_time, channel, {clean('value')} FROM f
  UNION ALL SELECT split, unit_id, cycle_time, channel || '_rollingmean_4', mean4 FROM f
  UNION ALL SELECT split, unit_id, cycle_time, channel || '_rollingmean_4_norm', norm FROM f),
pairs AS (SELECT a.split, a.variable AS var_a, b.variable AS var_b, a.x AS xa, b.x AS xb
          FROM vars a JOIN vars b ON a.split = b.split AND a.unit_id = b.unit_id AND a.cycle_time = b.cycle_time)
SELECT split, var_a, var_b,
       CASE WHEN count(*) FILTER (WHERE xa IS NOT NULL AND xb IS NOT NULL) >= 2
            THEN covar_samp(xa, xb) / nullif(stddev_samp(CASE WHEN xb IS NOT NULL THEN xa END)
                                             * stddev_samp(CASE WHEN xa IS NOT NULL THEN xb END), 0) END AS corr
FROM pairs GROUP BY split, var_a, var_b
"""
