"""Exact duplicates by an extendible-hash index on shared files.

Texts are equal when they are identical after every run of ASCII white space is
replaced by one space.  Everything here is DataFrame functions.

1. One pass over the texts writes an entry per document: the hash key of its
   normalised text, the text's SHA-256, and the id.
2. The directory starts with one bucket for all keys.  While a bucket has more
   distinct keys than it may hold, the directory doubles and the bucket splits by
   the next bit.  The directory has a fixed greatest depth and so a fixed size.
3. Owner tasks get whole buckets, and so whole ranges of keys.  They follow each key's
   chain of entries and write its length into the bucket's files.  Copies of one text
   are counted before they move, so that a text which makes up a third of the table is
   one entry for each task.
4. Documents look themselves up in the buckets.  Those alone on their chain are done.
   The others' texts are fetched by id, which spreads the copies of a common text over
   all tasks, and their bytes are compared; equal texts are counted before they move.

A null text counts as empty, and empty texts are copies of one another.  Of equal
texts, the smallest id stays.  Rows that repeat an id count as rows, and all stay
or go together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.tables import read, written
from wearline.operators.joins import with_facts

#: Distinct keys that a bucket holds before it splits, and bits of the deepest directory.
BUCKET_KEYS = 1 << 12
DEEPEST = 12


def normalised(text: str = "text") -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def _prefix(bits: int) -> Column:
    """The key's first ``bits`` bits as a number."""
    return F.shiftrightunsigned("key", 64 - bits).cast("int") if bits else F.lit(0)


def directory(texts: DataFrame) -> list[int]:
    """The bucket of every slot.  A bucket's number is the least key prefix in it."""
    counts = [0] * (1 << DEEPEST)
    for slot, n in texts.groupBy(_prefix(DEEPEST).alias("slot")).agg(F.count("*")).collect():
        counts[slot] = n
    depth, slots = 0, [(0, 0)]
    while depth < DEEPEST:
        width = 1 << (DEEPEST - depth)
        full = {bucket for bucket, own in slots if own == depth and sum(counts[bucket : bucket + width]) > BUCKET_KEYS}
        if not full:
            break
        # the directory doubles; a bucket with room keeps both halves
        slots = [
            (bucket + half * width // 2, depth + 1) if bucket in full else (bucket, own) for bucket, own in slots for half in (0, 1)
        ]
        depth += 1
    return [bucket for bucket, _ in slots]


def build_index(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The entries by document, and the buckets of distinct texts with their chains' lengths."""
    text = normalised()
    entries = written(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")), "entries")
    texts = written(entries.groupBy("key", "text_sha256").agg(F.count("*").alias("n_rows")), "texts")
    slots = directory(texts)
    depth = (len(slots) - 1).bit_length()
    buckets = docs.sparkSession.createDataFrame(list(enumerate(slots)), "slot int, bucket int")
    # at most 2 ** DEEPEST short rows
    placed = texts.withColumn("slot", _prefix(depth)).join(F.broadcast(buckets), "slot").drop("slot")
    chain = F.sum("n_rows").over(Window.partitionBy("bucket", "key"))
    return entries, written(placed.repartitionByRange("bucket").withColumn("chain", chain), "buckets")


def duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` per row."""
    entries, index = build_index(docs)
    n_docs, name = entries.count(), ["key", "text_sha256"]
    located = written(with_facts(entries, index, name, "n_rows", n_docs).select("doc_id", *name, "chain"), "located")
    chained = located.where("chain > 1").select(F.col("doc_id").alias("_id"), F.col("key").alias("_key"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(normalised()).alias("key"), normalised().alias("text"))
    texts = texts.join(chained, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left_semi")
    equal = texts.groupBy("key", "text").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    equal = written(equal.select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal")
    found = with_facts(located, equal, name, "group_size", n_docs)
    keep = F.coalesce("keep_id", "doc_id")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    return found.select("doc_id", keep.alias("keep_id"), size.alias("group_size"), F.col("doc_id").eqNullSafe(keep).alias("kept"), "text_sha256")


def duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return duplicates(read(spark, root, "documents"))
