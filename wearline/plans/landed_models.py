"""Models and histories across landed log files and telemetry.

* ``train_rul_per_subset``: one remaining-life model for each landed subset.
* ``score_landed_logs``: the telemetry model's estimate for each engine of landed test files.
* ``unify_histories``: telemetry and landed files as one labelled history by unit.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.functions.columns import fleet_code, split_name
from wearline.operators import metrics as M
from wearline.operators import models as ML
from wearline.operators.curation import CHUNK, chunk_of
from wearline.operators.features import smooth_and_scale
from wearline.operators.joins import with_facts
from wearline.operators.least_squares import fit_by_group, predicted
from wearline.plans.feature_chain import labelled_readings, read_features
from wearline.plans.logs import INGEST_SENSOR_LOGS_SQL, LOG_UNIT, PREPARE_FEATURES_SQL, labelled_log, saved_log_features, truth_values, typed_sensor_log
from wearline.plans.sql_parts import LABELLED
from wearline.plans.training import REG_FEATURES, fit_linear_rul
from wearline.schema import CHANNELS, CYCLE, REGRESSION_CHANNELS, UNIT
from wearline.session import scratch_path
from wearline.sources.tables import Tables, saved


# ------------------------------------------------------- a model per subset

def train_rul_per_subset(
    spark: SparkSession, root: str, path: str | None = None, features: str | None = None, fmt: str = "parquet"
) -> DataFrame:
    """A linear remaining-life model for each subset, and its error on the subset's test engines.

    The features of all landed files are written below ``path`` and read back.  ``features``
    names a folder with features written before, in the format ``fmt`` (Parquet, or CSV
    with a header), to train from instead.  The coefficients are kept as ``models`` below
    ``path``.  Only train engines shape a model.
    """
    path = path or scratch_path(spark, "subset_models")
    if features is None:
        features = f"{path}/log_features"
        saved_log_features(Tables(spark, root).log_lines, features, fmt)
    wide = read_features(spark, features, fmt).wide
    inputs = {c: F.col(norm).cast("double") if norm in wide.columns else F.lit(None).cast("double") for c, norm in zip(REGRESSION_CHANNELS, REG_FEATURES, strict=True)}
    rows = wide.select("subset", "split", F.col("rul").cast("double").alias("rul"), *(x.alias(c) for c, x in inputs.items()))

    # a subset without train rows still gets its row, with nothing to learn from
    learned = rows.withColumn("rul", F.when(F.col("split") == "train", F.col("rul")))
    models = saved(fit_by_group(learned, ["subset"], REGRESSION_CHANNELS, "rul"), f"{path}/models").withColumnRenamed("n_rows", "n_train")

    test = rows.where("split = 'test' and rul is not null").where(ML.is_complete(REGRESSION_CHANNELS))
    sizes = test.groupBy("subset").agg(F.count("*").alias("n_test"))
    facts = models.join(sizes, "subset")
    scored = with_facts(test, facts, ["subset"], "n_test", test.count()).select("subset", F.col("rul").alias("y"), predicted(REGRESSION_CHANNELS).alias("p"))
    quality = M.regression_metrics(scored.where("p is not null"), ["subset"]).drop("n_rows")
    return models.join(sizes, "subset", "left").join(quality, "subset", "left").select(
        "subset", "n_train", "intercept", *(f"w_{c}" for c in REGRESSION_CHANNELS),
        F.coalesce("n_test", F.lit(0)).alias("n_test"), *M.REGRESSION_METRICS,
    )


TRAIN_RUL_PER_SUBSET_SQL = f"""
WITH f AS ({PREPARE_FEATURES_SQL}),
w AS (SELECT subset, split, engine, cycle_time, any_value(rul) AS y, max(norm) FILTER (WHERE channel = 'sensor12') AS x1,
             max(norm) FILTER (WHERE channel = 'sensor7') AS x2
      FROM f GROUP BY subset, split, engine, cycle_time),
m AS (SELECT subset, count(*) AS n, var_samp(x1) AS a, var_samp(x2) AS b, covar_samp(x1, x2) AS c, covar_samp(x1, y) AS p,
             covar_samp(x2, y) AS q, avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my
      FROM w WHERE split = 'train' AND x1 IS NOT NULL AND x2 IS NOT NULL GROUP BY subset),
co AS (SELECT *, (p * b - q * c) / (a * b - c * c) AS w1, (q * a - p * c) / (a * b - c * c) AS w2
       FROM m WHERE n > 2 AND a * b - c * c > 1e-9 * a * b),
e AS (SELECT subset, count(*) AS n_test, avg(d * d) AS mse, avg(abs(d)) AS mae, var_pop(y) AS v
      FROM (SELECT w.subset, y, y - (my - w1 * m1 - w2 * m2 + w1 * x1 + w2 * x2) AS d FROM w LEFT JOIN co USING (subset)
            WHERE split = 'test' AND y IS NOT NULL AND x1 IS NOT NULL AND x2 IS NOT NULL) GROUP BY subset)
SELECT s.subset, coalesce(m.n, 0) AS n_train, co.my - w1 * co.m1 - w2 * co.m2 AS intercept, w1 AS w_sensor12, w2 AS w_sensor7,
       coalesce(n_test, 0) AS n_test, mse, sqrt(mse) AS rmse, mae, 1 - mse / nullif(v, 0) AS r2
FROM (SELECT DISTINCT subset FROM w) s LEFT JOIN m USING (subset) LEFT JOIN co USING (subset) LEFT JOIN e USING (subset)
"""


# --------------------------------------------------- scoring with a kept model

def engine_estimates(lines: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``subset, engine, last_cycle, predicted_rul`` for every engine of the test files.

    The features are built from the engine's own lines, and the model is applied as it is.
    The estimate is NULL where a feature is missing, and without a model."""
    unit = ["subset", "engine"]
    rows = typed_sensor_log(lines).where("split = 'test'").withColumn(CHUNK, chunk_of(CYCLE)).repartition(*unit, CHUNK)
    scaled = smooth_and_scale(rows.select(*unit, CYCLE, CHUNK, *REGRESSION_CHANNELS), REGRESSION_CHANNELS, keys=unit)
    last = scaled.groupBy(*unit).agg(F.max(CYCLE).alias("last_cycle"), *(F.max_by(c, CYCLE).alias(c) for c in REG_FEATURES))
    none = last.withColumn("predicted_rul", F.lit(None).cast("double"))
    if model is not None:
        complete = ML.is_complete(REG_FEATURES)
        scored = model.transform(last.where(complete)).withColumn("predicted_rul", F.col("prediction"))
        none = scored.select(none.columns).unionByName(none.where(~complete))
    return none.select(*unit, "last_cycle", "predicted_rul")


def score_landed_logs(spark: SparkSession, root: str, models: str | None = None) -> DataFrame:
    """Remaining life of every engine of the landed test files at its last cycle, beside the truth.

    The model is the one that ``fit_linear_rul`` kept in the folder ``models``.  Without a
    folder, it is first trained on the telemetry under ``root``, never on the landed files."""
    if models is None:
        models = scratch_path(spark, "linear_rul")
        fit_linear_rul(spark, root, models)
    lines = Tables(spark, root).log_lines
    estimates = engine_estimates(lines, ML.load_model(spark, models))
    truth = truth_values(lines).select("subset", "engine", F.col("rul").alias("truth_rul"))
    return estimates.join(truth, ["subset", "engine"], "left").withColumn("error", F.col("predicted_rul") - F.col("truth_rul"))


# ------------------------------------------------------------ one history

HISTORY_COLUMNS = [UNIT, "source", "fleet", "split", CYCLE, "rul", "classification", *CHANNELS]


def registered_engines(fleet_units: DataFrame) -> DataFrame:
    """The unit and fleet of each engine of the landed files; the smallest unit if several fit."""
    fleet = fleet_code("fleet_code")
    return (
        fleet_units.where(F.col("source") == "file")
        .select(F.format_string("%s_b%04d", fleet, "batch").alias("subset"), split_name("split").alias("split"), "engine", UNIT, fleet.alias("fleet"))
        .groupBy(*LOG_UNIT)
        .agg(F.min_by("fleet", UNIT).alias("fleet"), F.min(UNIT).alias(UNIT))
    )


def unify_histories(spark: SparkSession, root: str, path: str | None = None, mode: str = "errorifexists") -> DataFrame:
    """One labelled history of all machines, from telemetry and from landed files.

    It is written as ``history`` below ``path``.  Readings of landed engines that no
    registered unit fits are set aside as ``unregistered``."""
    path = path or scratch_path(spark, "histories")
    t = Tables(spark, root)
    fleets = t.fleet_units.select(UNIT, fleet_code("fleet_code").alias("fleet"))
    telemetry = labelled_readings(spark, root).join(fleets, UNIT).withColumn("source", F.lit("telemetry"))

    landed = labelled_log(t.log_lines)
    # engines meet their unit on a small table; the readings stay clustered by engine and chunk
    engines = landed.select(*LOG_UNIT, CHUNK).distinct().join(registered_engines(t.fleet_units), LOG_UNIT, "left")
    landed = landed.join(engines.hint("shuffle_hash"), [*LOG_UNIT, CHUNK]).withColumn("source", F.lit("file"))
    landed = saved(landed.drop(CHUNK), f"{path}/landed", mode=mode)
    saved(landed.where(F.col(UNIT).isNull()).drop(UNIT, "fleet"), f"{path}/unregistered", mode=mode)
    both = telemetry.select(HISTORY_COLUMNS).unionByName(landed.where(F.col(UNIT).isNotNull()).select(HISTORY_COLUMNS))
    return saved(both, f"{path}/history", "source", mode=mode)


_CHANNEL_LIST = ", ".join(CHANNELS)

UNIFY_HISTORIES_SQL = f"""
WITH lab AS ({LABELLED}),
ing AS ({INGEST_SENSOR_LOGS_SQL}),
truth AS (SELECT subset, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS engine, t AS rul
          FROM (SELECT *, regexp_extract(file_name, '^RUL_?(.*?)(\\.[^.]*)?$', 1) AS subset,
                       try_cast(regexp_replace(line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS INTEGER) AS t
                FROM log_lines WHERE starts_with(file_name, 'RUL') AND trim(line, ' \t\r') <> '')),
life AS (SELECT subset, split, engine, max(cycle_time) AS last_ FROM ing GROUP BY ALL),
units AS (SELECT upper(trim(fleet_code)) || '_b' || printf('%04d', batch) AS subset, lower(trim(split)) AS split, engine,
                 min(unit_id) AS unit_id, arg_min(upper(trim(fleet_code)), unit_id) AS fleet
          FROM fleet_units WHERE source = 'file' GROUP BY ALL),
f AS (SELECT u.unit_id, 'file' AS source, u.fleet, i.*, CAST(last_ - cycle_time + CASE WHEN i.split = 'train' THEN 0 ELSE t.rul END AS INTEGER) AS rul
      FROM ing i JOIN life USING (subset, split, engine) JOIN units u USING (subset, split, engine)
      LEFT JOIN truth t ON t.subset = i.subset AND t.engine = i.engine)
SELECT unit_id, source, fleet, split, cycle_time, rul, CASE WHEN rul <= 30 THEN 1 ELSE 0 END AS classification, {_CHANNEL_LIST} FROM f
UNION ALL
SELECT unit_id, 'telemetry', upper(trim(fleet_code)), lab.split, cycle_time, rul, classification, {_CHANNEL_LIST}
FROM lab JOIN fleet_units USING (unit_id)
"""
