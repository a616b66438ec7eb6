"""Read the delivered Parquet tables with their declared schemas.

A table named ``name`` lives at ``<root>/<name>.parquet`` (a file or a
folder of part files).  The schema is applied at the scan, so a drifted
file fails loudly instead of silently changing column types, and Catalyst
can prune columns and push filters into the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.schema import TABLES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one delivered table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the delivered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)


def saved(df: DataFrame, path: str, *partitions: str, fmt: str = "parquet", mode: str = "errorifexists") -> DataFrame:
    """``df`` written to ``path`` and read back, with the same columns.

    ``fmt`` is ``parquet`` or ``csv`` (with a header).  An existing table stops the
    job unless the caller asks for ``mode="overwrite"``.
    """
    if fmt not in ("parquet", "csv"):
        raise ValueError(f"unknown format {fmt!r}")
    options = {"header": True} if fmt == "csv" else {}
    df.write.mode(mode).partitionBy(*partitions).format(fmt).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).format(fmt).options(**options).load(path).select(df.columns)
