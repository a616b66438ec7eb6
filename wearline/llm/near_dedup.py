"""Near-duplicate documents by SuperMinHash signatures.

Two documents are linked when their sets of word shingles have a Jaccard
similarity of at least ``similarity``.  The steps:

1. One pass over the texts gives each document a SuperMinHash signature.  Every
   shingle visits the signature's slots in its own random order, and a slot
   keeps the earliest visit.  The ranks of one shingle are thus never equal,
   which lowers the variance, and the walk stops as soon as no slot can improve.
2. Documents with equal shingle sets are folded into their smallest id.
3. Signatures are cut into bands.  In each bucket of equal bands, every member
   is compared with the member that shares the most buckets with others, not
   with all members.  All comparisons use the full shingle sets.
4. Union-find turns the links into groups.
5. Buckets that still hold several groups get an exact search: two sets as
   similar as asked for must share one of their few rarest shingles, early enough
   for the rest to make up the similarity.

An upper bound on missed links is the chance that no band agrees: with 24
bands of 4 rows, 3 in a million at a similarity of 0.8, less above.

Empty and null texts have no shingles and are linked with nothing.  Texts with
fewer words than a shingle have one, the whole text.  Rows without an id are
left out.  Rows that repeat an id are one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.grouping import connected_groups
from wearline.llm.tables import id_and_bytes, read, record_batch, rows_of, written
from wearline.llm.words import hash_texts, mix, sequence_hashes, whole_hash

#: Slots of a signature: a prime, so that every step width visits all slots.
SLOTS = 97
BANDS, ROWS = 24, 4

_STEP = np.uint64(0x9E3779B97F4A7C15)
_PROFILE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])
_SETS = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])
_RARE = pa.schema([("doc_id", pa.int64()), ("size", pa.int64()), ("shingle", pa.int64()), ("left", pa.int64())])
_PAIRS = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def shingle_set(words: np.ndarray, length: int) -> np.ndarray:
    """The distinct shingles, sorted; a shorter text is one shingle."""
    if 0 < len(words) < length:
        return whole_hash(words)
    return np.unique(sequence_hashes(words, length))


def signature(shingles: np.ndarray) -> np.ndarray:
    """The SuperMinHash of a non-empty set.

    A slot's value is the rank of the visit in its top byte and random bits
    below it; the least value wins.
    """
    seeds = mix(shingles ^ _STEP)
    stride = (np.uint64(1) + seeds % np.uint64(SLOTS - 1)).astype(np.int64)
    slot = ((seeds >> np.uint64(32)) % np.uint64(SLOTS)).astype(np.int64)
    best = np.full(SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
    for rank in range(SLOTS):
        value = (mix(seeds + np.uint64(rank << 32)) >> np.uint64(8)) | np.uint64(rank << 56)
        np.minimum.at(best, slot, value)
        if best.max() < (rank + 1) << 56:
            break
        slot = (slot + stride) % SLOTS
    return best


def band_keys(values: np.ndarray) -> np.ndarray:
    """One hash per band of rows; equal rows in different bands differ."""
    rows = values[: BANDS * ROWS].reshape(BANDS, ROWS)
    keys = np.arange(BANDS, dtype=np.uint64) * _STEP
    for row in range(ROWS):
        keys = mix(keys ^ rows[:, row])
    return keys.view(np.int64)


def _profiles(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            ids = batch.column(0).to_pylist()
            texts = (data.lower() for _, data in rows_of(batch, "doc_id", "data"))
            for doc_id, words in zip(ids, hash_texts(texts), strict=True):
                found = shingle_set(words, length)
                if not len(found):
                    out.append((doc_id, 0, 0, 0, []))
                    continue
                sums = [int(mix(found + np.uint64(k)).sum().view(np.int64)) for k in (1, 2)]
                out.append((doc_id, len(found), *sums, band_keys(signature(found))))
            yield record_batch(_PROFILE, list(zip(*out, strict=True)) or [[]] * 5)

    return run


def _shingle_sets(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (data.lower() for _, data in rows_of(batch, "doc_id", "data"))
            sets = [shingle_set(words, length).tobytes() for words in hash_texts(texts)]
            yield record_batch(_SETS, [batch.column(0).to_pylist(), sets])

    return run


def _similar(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for a, b, x, y in rows_of(batch, "a", "b", "x", "y"):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                shared = len(np.intersect1d(x, y, assume_unique=True))
                if 100 * shared >= percent * (len(x) + len(y) - shared):
                    kept.append((a, b))
            yield record_batch(_PAIRS, list(zip(*kept, strict=True)) or [[], []])

    return run


def verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets are similar enough, from a table."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("x"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("y"))
    # a set of the size of the larger one at most shares the smaller one
    sizes = F.octet_length("x"), F.octet_length("y")
    possible = 100 * F.least(*sizes) >= percent * F.greatest(*sizes)
    return written(pairs.join(left, "a").join(right, "b").where(possible).mapInArrow(_similar(percent), "a long, b long"), "links")


def _star_pairs(shared: DataFrame) -> DataFrame:
    """Each bucket's members with its most central one."""
    reach = shared.groupBy("doc_id").agg(F.sum("n_docs").alias("reach"))
    centres = shared.join(reach, "doc_id").groupBy("band").agg(F.max_by("doc_id", F.struct("reach", -F.col("doc_id"))).alias("centre"))
    pairs = shared.join(centres, "band").where("doc_id <> centre")
    return pairs.select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b")).distinct()


#: Cells of the table that estimates how common a shingle is; its size is fixed.
COMMONNESS_CELLS = 1 << 18
_SLICES = 16


def _commonness(sets: DataFrame) -> np.ndarray:
    """How often shingles of each cell occur.  The order that follows from it is
    the same for all sets, so errors cost time and never a link."""
    width = COMMONNESS_CELLS // _SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = np.zeros(COMMONNESS_CELLS, dtype=np.int64)
        for batch in batches:
            for (data,) in rows_of(batch, "shingles"):
                cells += np.bincount((np.frombuffer(data, np.uint64) % np.uint64(COMMONNESS_CELLS)).astype(np.int64), minlength=COMMONNESS_CELLS)
        used = np.flatnonzero(cells)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(cells[used])], names=["cell", "n"])

    total = np.zeros(width * _SLICES, dtype=np.int64)
    rows = sets.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    total[rows["cell"].to_numpy()] = rows["n"].to_numpy()
    return total


def _rare_shingles(common: np.ndarray, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys, left = [], [], []
            for doc_id, data in rows_of(batch, "doc_id", "shingles"):
                found = np.frombuffer(data, np.uint64)
                order = np.lexsort((found, common[(found % np.uint64(COMMONNESS_CELLS)).astype(np.int64)]))
                first = found[order[: len(found) + (-percent * len(found)) // 100 + 1]]
                ids.append(np.full((len(first), 2), (doc_id, len(found))))
                keys.append(first.view(np.int64))
                left.append(len(found) - np.arange(len(first)))
            doc_id, size = np.concatenate(ids).T if ids else ([], [])
            keys, left = (np.concatenate(x) if x else [] for x in (keys, left))
            yield record_batch(_RARE, [doc_id, size, keys, left])

    return run


def _rest_pairs(shared: DataFrame, sets: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs of different groups that could be linked, in buckets that hold several."""
    roots = groups.select(F.col("item").alias("doc_id"), "root")
    member = shared.join(roots, "doc_id", "left").withColumn("root", F.coalesce("root", "doc_id"))
    mixed = member.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("band")
    open_docs = written(member.join(mixed, "band", "left_semi").select("doc_id", "root").distinct(), "open")
    open_sets = written(sets.join(open_docs, "doc_id", "left_semi"), "open-sets")
    rare = open_sets.mapInArrow(_rare_shingles(_commonness(open_sets), percent), "doc_id long, size long, shingle long, left long").join(open_docs, "doc_id")
    rare = written(rare, "rare")
    # the largest group of a shingle has no need to meet itself
    per_root = rare.groupBy("shingle", "root").agg(F.count("*").alias("n"))
    largest = per_root.groupBy("shingle").agg(F.max_by("root", F.struct("n", "root")).alias("largest"), F.count("*").alias("roots")).where("roots > 1")
    several = rare.join(largest, "shingle")
    few = several.where("root <> largest").select("shingle", *(F.col(c).alias(f"x_{c}") for c in ("doc_id", "size", "left", "root")))
    # two sets whose first common shingle this is share at most what is left of either
    enough = F.least("left", "x_left") * (100 + percent) >= percent * (F.col("size") + F.col("x_size"))
    pairs = few.join(several, "shingle").where(enough & (F.col("root") != F.col("x_root")))
    return pairs.select(F.least("x_doc_id", "doc_id").alias("a"), F.greatest("x_doc_id", "doc_id").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every document.

    ``component_id`` is the smallest id that links lead to; that document is kept.
    """
    texts = id_and_bytes(docs).where("doc_id is not null")
    profiles = written(texts.mapInArrow(_profiles(shingle_words), "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"), "profiles")
    same = ["set_a", "set_b", "n_shingles"]
    folded = profiles.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    folded = written(folded, "folded")
    keys = folded.select(F.col("first_id").alias("doc_id"), F.explode("bands").alias("band"))
    crowded = keys.groupBy("band").agg(F.count("*").alias("n_docs")).where("n_docs > 1")
    shared = written(keys.join(crowded, "band"), "shared")

    in_question = shared.select("doc_id").distinct()
    sets = written(texts.join(in_question, "doc_id").mapInArrow(_shingle_sets(shingle_words), "doc_id long, shingles binary"), "sets")
    links = verified(_star_pairs(shared), sets, percent)
    groups = connected_groups(links)
    more = verified(_rest_pairs(shared, sets, groups, percent), sets, percent)
    if not more.isEmpty():
        groups = connected_groups(groups.select(F.col("item").alias("a"), F.col("root").alias("b")).union(more))

    roots = folded.select(*same, "first_id").join(groups.withColumnRenamed("item", "first_id"), "first_id", "left")
    roots = roots.select(*same, F.coalesce("root", "first_id").alias("component_id"))
    found = profiles.drop("bands").join(roots, same, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))


def near_duplicate_report(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their four-word shingles."""
    return near_duplicates(read(spark, root, "documents"), shingle_words=4, percent=80)
