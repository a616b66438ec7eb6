"""Near copies among embeddings, by cross-polytope hashing.

Equal vectors of a label become one class first.  Each class vector is rotated at random
(three times random signs, then a fast Hadamard transform).  The axis it comes closest to,
with its sign, is its bucket, and it also joins the buckets of the next closest axes.  Two
vectors are near when they share a bucket and their cosine reaches the limit.

Buckets of over 4,096 vectors are split into blocks, and every two blocks meet in a task of
their own.  A task counts links and joins linked vectors into groups; it never writes out
pairs, except for those so close to the limit that 16 bits a component cannot decide.
Those few are computed anew from the full vectors.

With four buckets a vector, 99.6 % of the pairs with a cosine of exactly 0.93 share one, and
more of the closer ones.  Whether two vectors meet depends on nothing but these two, so a link
found in a small table is found in any larger one.  Buckets can also be named by the axes of
several ``rotations``: they are smaller then, but miss more links.

Vectors that are null, empty, all zero or hold a null or non-finite component are near to
nothing, and neither are those without a label.  Vectors of different lengths are never
compared.  Rows that repeat an id count as vectors of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.grouping import connected_groups
from wearline.llm.tables import read, record_batch, written
from wearline.llm.words import mix
from wearline.operators.joins import with_facts

BLOCK = 4096
_STEPS = 32767
_BUCKETED = pa.schema([("item", pa.int64()), ("label", pa.int64()), ("copies", pa.int64()), ("code", pa.binary()), ("buckets", pa.list_(pa.int64()))])
_FOUND = pa.schema([("item", pa.int64()), ("other", pa.int64()), ("n", pa.int64())])


def comparable(vector: str = "embedding") -> Column:
    """Whether the vector has a direction: only finite components, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The Hadamard transform of every row, in as many additions as n log n."""
    n, width = x.shape
    half = 1
    while half < width:
        pairs = x.reshape(n, -1, 2, half)
        x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(n, width)
        half *= 2
    return x / np.sqrt(width)


def nearest_axes(unit: np.ndarray, rotation: int, probes: int) -> np.ndarray:
    """The numbers of the ``probes`` signed axes that each rotated row is closest to."""
    width = 1 << max(unit.shape[1] - 1, 1).bit_length()
    x = np.pad(unit, ((0, 0), (0, width - unit.shape[1])))
    for signs in np.random.default_rng(rotation).choice([-1.0, 1.0], (3, width)):
        x = _hadamard(x * signs)
    best = np.argsort(-np.abs(x), axis=1, kind="stable")[:, :probes]
    return 2 * best + (np.take_along_axis(x, best, 1) < 0)


def bucket_names(unit: np.ndarray, rotations: int, probes: int) -> np.ndarray:
    """The buckets of each row: every choice of one close axis in each rotation."""
    axes = [nearest_axes(unit, k, probes) for k in range(rotations)]
    names = []
    for choice in product(range(axes[0].shape[1]), repeat=rotations):
        name = np.full(len(unit), unit.shape[1], np.uint64)
        for own, k in zip(axes, choice, strict=True):
            name = mix(name * np.uint64(1 << 20) + own[:, k].astype(np.uint64))
        names.append(name.view(np.int64))
    return np.stack(names, axis=1)


def _unit(vectors: list) -> np.ndarray:
    x = np.array(vectors, float)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _bucketed(rotations: int, probes: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["embedding"].value_lengths().to_numpy(zero_copy_only=False)
            for length in np.unique(lengths):
                rows = batch.filter(pa.array(lengths == length))
                unit = _unit(rows["embedding"].flatten().to_numpy(zero_copy_only=False).reshape(-1, length))
                codes = [row.tobytes() for row in np.rint(unit * _STEPS).astype(np.int16)]
                names = list(bucket_names(unit, rotations, probes))
                yield record_batch(_BUCKETED, [rows["item"], rows["label"], rows["copies"], codes, names])

    return run


def _groups(near: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The connected rows and columns of a matrix of links, group by group."""
    left = near.any(axis=1)
    while left.any():
        rows = np.zeros(len(near), bool)
        columns = np.zeros(near.shape[1], bool)
        fresh = np.array([left.argmax()])
        while len(fresh):
            rows[fresh] = True
            found = near[fresh].any(axis=0) & ~columns
            columns |= found
            fresh = np.flatnonzero(near[:, found].any(axis=1) & ~rows)
        left &= ~rows
        yield np.flatnonzero(rows), np.flatnonzero(columns)


def _compared(least: float) -> Callable[[pa.Table], pa.Table]:
    """Compares the vectors of one bucket, or of two blocks of it."""

    def run(rows: pa.Table) -> pa.Table:
        item, copies, first = (rows[c].to_numpy() for c in ("item", "copies", "first"))
        bucket, own_block = rows["bucket"][0].as_py(), rows["low"][0].as_py() == rows["high"][0].as_py()
        names = np.array(rows["buckets"].to_pylist())
        code = np.frombuffer(b"".join(rows["code"].to_pylist()), np.int16).reshape(len(item), -1).astype(np.float32) / _STEPS
        a, b = (np.arange(len(item)),) * 2 if own_block else (np.flatnonzero(first), np.flatnonzero(~first))
        cosine = code[a] @ code[b].T
        # what rounding to 16 bits can change at most
        doubt = np.sqrt(code.shape[1]) / _STEPS + 1e-5
        near, maybe = cosine >= least + doubt, np.abs(cosine - least) < doubt
        # two vectors count in the first bucket that they share
        earlier = np.unique(names[names < bucket])
        joined = np.zeros((len(item), len(earlier)), np.float32)
        for column in names.T:
            at = np.flatnonzero(column < bucket)
            joined[at, np.searchsorted(earlier, column[at])] = 1
        here = (joined[a] @ joined[b].T) == 0
        if own_block:
            np.fill_diagonal(near, False)
            np.fill_diagonal(maybe, False)
        n = np.zeros(len(item))
        n[a] += (near & here) @ copies[b].astype(float)
        if own_block:
            np.fill_diagonal(near, near.any(axis=1))
            maybe = np.triu(maybe)
        else:
            n[b] += copies[a].astype(float) @ (near & here)
        root = item.copy()
        for some, others in _groups(near):
            group = np.r_[a[some], b[others]]
            root[group] = item[group].min()
        linked = np.flatnonzero((root != item) | (n > 0))
        i, j = np.nonzero(maybe & here)
        found = [np.r_[item[linked], item[a[i]]], np.r_[root[linked], item[b[j]]], [*n[linked].astype(int).tolist(), *[None] * len(i)]]
        return pa.Table.from_batches([record_batch(_FOUND, found)])

    return run


def _cosine(a: str, b: str) -> Column:
    def dot(x: str, y: str) -> Column:
        return F.aggregate(F.zip_with(x, y, lambda p, q: p.cast("double") * q.cast("double")), F.lit(0.0), lambda s, p: s + p)

    return dot(a, b) / F.sqrt(dot(a, a)) / F.sqrt(dot(b, b))


def near_vectors(vectors: DataFrame, least: float = 0.93, probes: int = 4, rotations: int = 1) -> DataFrame:
    """For every row its ``vec_id``, the number of other vectors that are near to it
    (``n_links``), the smallest id that links lead to (``component_id``) and whether that
    is its own (``kept``)."""
    total = vectors.count()
    key = [F.xxhash64("label", "embedding").alias("key_a"), F.xxhash64(F.lit(1), "label", "embedding").alias("key_b")]
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "embedding")
    members = rows.select("vec_id", *(F.when(F.col("label").isNotNull() & comparable(), k).alias(n) for k, n in zip(key, ["key_a", "key_b"], strict=True)))
    classes = rows.where("label is not null").where(comparable()).groupBy("label", "embedding").agg(F.min("vec_id").alias("item"), F.count("*").alias("copies"))
    hashed = written(
        classes.mapInArrow(_bucketed(rotations, probes), "item long, label long, copies long, code binary, buckets array<long>"), "vector-buckets"
    )

    entries = hashed.withColumn("bucket", F.explode("buckets"))
    crowded = entries.groupBy("label", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).where("blocks > 1")
    blocks = F.coalesce("blocks", F.lit(1))
    placed = entries.join(crowded, ["label", "bucket"], "left").withColumn("own", F.pmod(F.xxhash64("item"), blocks))
    met = placed.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).select(
        "label", "bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") <= F.col("other")).alias("first"), "item", "copies", "code", "buckets",
    )
    found = written(met.groupBy("label", "bucket", "low", "high").applyInArrow(_compared(least), "item long, other long, n long"), "vector-links")

    full = rows.select(F.col("vec_id").alias("item"), "embedding")
    close = found.where("n is null").select("item", "other").join(full, "item").join(full.toDF("other", "vector"), "other")
    close = close.where(_cosine("embedding", "vector") >= least).select("item", "other")
    close = written(close, "vector-links")
    links = found.where("n is not null and item <> other").select("item", "other").union(close)
    sizes = hashed.select("item", "copies")
    both = close.union(close.select("other", "item")).join(sizes.toDF("other", "n"), "other").select("item", "n")
    counts = found.where("n is not null").select("item", "n").union(both).groupBy("item").agg(F.sum("n").alias("n"))
    groups = connected_groups(links)

    firsts = members.join(sizes, F.col("vec_id") == F.col("item"))
    facts = firsts.join(counts, "item", "left").join(groups, "item", "left").select(
        "key_a", "key_b", "copies",
        (F.col("copies") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"), F.coalesce("root", "item").alias("component_id"),
    )
    facts = written(facts, "vector-groups")
    return with_facts(members, facts, ["key_a", "key_b"], "copies", total).select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        (F.coalesce("component_id", "vec_id") == F.col("vec_id")).alias("kept"),
    )


def near_vector_report(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near copies among all rows of the table ``embeddings``."""
    return near_vectors(read(spark, root, "embeddings"))
