"""Reading, scratch tables and Arrow batches shared by the operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.session import scratch_path


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{table}.parquet")


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared scratch folder and read back.

    Later steps then start from files that outlive any executor.
    """
    spark = df.sparkSession
    path = scratch_path(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def id_and_bytes(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The key and the text as UTF-8 bytes; a null text counts as empty."""
    return df.select(F.col(key).cast("long").alias(key), F.coalesce(F.col(text).cast("binary"), F.lit(b"")).alias("data"))


def rows_of(batch: pa.RecordBatch, *columns: str) -> Iterator[tuple]:
    """The named columns row by row, converted a few rows at a time."""
    for start in range(0, batch.num_rows, 256):
        part = batch.slice(start, 256)
        yield from zip(*(part.column(part.schema.get_field_index(c)).to_pylist() for c in columns), strict=True)


def record_batch(schema: pa.Schema, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, type=f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``rejected``; a row without an id stays."""
    return docs.join(rejected.select("doc_id"), "doc_id", "left_anti").select(docs.columns)
