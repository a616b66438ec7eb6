"""Landed text files read from a folder, and figures of very large counts."""

from pyspark.sql import functions as F

from wearline.operators.metrics import won_share
from wearline.sources.log_files import read_landed_folder


def test_files_read_back_with_their_line_numbers(spark, sf001, tmp_path):
    rows = sorted(tuple(r) for r in spark.read.parquet(f"{sf001}/log_lines.parquet").select("file_name", "line_no", "line").collect())
    files = {}
    for name, _, line in rows:
        files.setdefault(name, []).append(line)
    for name, lines in files.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        found = sorted(tuple(r) for r in read_landed_folder(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert found == rows


def test_pair_share_of_billions_of_rows(spark):
    n = F.lit(4_000_000_000)
    share = spark.range(1).select(won_share(F.lit(8e18), n, n).alias("auc")).first()["auc"]
    assert abs(share - 0.5) < 1e-12
