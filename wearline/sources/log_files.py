"""Landed sensor log files: roles, validation and typed parsing.

Lines arrive as ``(file_name, line_no, line)``.  A file's role follows
from its name: ``train*.txt`` and ``test*.txt`` hold headerless,
space-separated readings with 26 positional fields; ``RUL*`` files hold one
remaining-life value per line, the k-th value belonging to the k-th engine
of the matching test file.  Other files are prose.

Validation is one regular-expression test per line, applied to the line as
a whole, so parsing stays inside generated code and bad lines are
quarantined with a reason instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.functions.columns import trimmed_line
from wearline.schema import LOG_FIELDS

N_FIELDS = len(LOG_FIELDS)
_INT = r"[+-]?[0-9]+"
_DEC = r"[+-]?[0-9]+(\.[0-9]+)?"
_WS = r"\s+"
# A good sensor line: two integers then 24 plain decimal numbers.
GOOD_SENSOR_LINE = f"^{_INT}{_WS}{_INT}({_WS}{_DEC}){{{N_FIELDS - 2}}}$"
# A good truth line: one plain integer.
GOOD_TRUTH_LINE = f"^{_INT}$"


def file_role(name: str = "file_name"):
    n = F.col(name)
    return (
        F.when(n.startswith("train") & n.endswith(".txt"), F.lit("train"))
        .when(n.startswith("test") & n.endswith(".txt"), F.lit("test"))
        .when(n.startswith("RUL"), F.lit("truth"))
        .otherwise(F.lit("other"))
    )


def file_subset(name: str = "file_name", role: str = "role"):
    """The subset a file belongs to: its name without the role prefix, the
    underscore after it and the extension."""
    n, r = F.col(name), F.col(role)
    data = F.regexp_extract(n, r"^(train|test)_?(.*)\.txt$", 2)
    truth = F.regexp_extract(n, r"^RUL_?(.*?)(\.[^.]*)?$", 1)
    return F.when(r.isin("train", "test"), data).when(r == "truth", truth)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``role``, ``subset``, the trimmed text, its token count and the
    line's class: ``empty``, ``bad_fields``, ``bad_token`` or ``good``
    (NULL for prose files)."""
    text = trimmed_line("line")
    out = lines.withColumn("role", file_role()).withColumn("subset", file_subset())
    out = out.withColumn("_text", text)
    n_tokens = F.when(F.col("_text") == "", F.lit(0)).otherwise(F.size(F.split(F.col("_text"), _WS)))
    out = out.withColumn("_n_tokens", n_tokens)
    data_class = (
        F.when(F.col("_text") == "", "empty")
        .when(F.col("_n_tokens") != N_FIELDS, "bad_fields")
        .when(~F.col("_text").rlike(GOOD_SENSOR_LINE), "bad_token")
        .otherwise("good")
    )
    truth_class = (
        F.when(F.col("_text") == "", "empty").when(~F.col("_text").rlike(GOOD_TRUTH_LINE), "bad_token").otherwise("good")
    )
    line_class = F.when(F.col("role").isin("train", "test"), data_class).when(F.col("role") == "truth", truth_class)
    return out.withColumn("line_class", line_class)


def sensor_rows(classified: DataFrame) -> DataFrame:
    """Typed rows of the good lines of train and test files, before
    resolving repeated keys."""
    good = classified.where(F.col("role").isin("train", "test") & (F.col("line_class") == "good"))
    tokens = F.split(F.col("_text"), _WS)
    typed = {
        name: F.try_element_at(tokens, F.lit(i + 1)).try_cast("int" if i < 2 else "double")
        for i, name in enumerate(LOG_FIELDS)
    }
    return good.select(
        "subset",
        F.col("role").alias("split"),
        *[typed[n].alias(n) for n in LOG_FIELDS],
        "file_name",
        "line_no",
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad non-empty lines of data and truth files, with the reason."""
    bad = classified.where(F.col("line_class").isin("bad_fields", "bad_token"))
    reason = (
        F.when(F.col("role") == "truth", F.lit("not_integer"))
        .when(F.col("line_class") == "bad_fields", F.lit("field_count"))
        .otherwise(F.lit("bad_token"))
    )
    return bad.select("file_name", "line_no", "line", reason.alias("reason"))


def read_landed_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Read the files of a landing folder as ``(file_name, line_no, line)``.

    Large files are read in blocks by several tasks.  Lines are numbered within
    their block, in reading order, and blocks by the lines before them.  Only a
    line feed ends a line, so a carriage return stays; a final one adds no line.
    """
    reader = spark.read.option("lineSep", "\n")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    block = ["_path", "_start"]
    lines = reader.text(folder).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_at"),
        F.col("value").alias("line"),
    )
    earlier = Window.partitionBy("_path").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    counts = lines.groupBy(*block).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(*block, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = lines.withColumn("_row", F.row_number().over(Window.partitionBy(*block).orderBy("_at")))
    return numbered.join(offsets, block).select(
        F.element_at(F.split("_path", "/"), -1).alias("file_name"),
        (F.col("_before") + F.col("_row")).cast("long").alias("line_no"),
        "line",
    )
