"""Hard negatives for contrastive training, by threshold joins on inner products.

For an anchor, the positives are its best rows of the same label.  The hard negatives of a
positive are rows of other labels that score nearly as high as the positive, but not
higher.  Both searches compare every anchor with every row.

Rows and anchors are dealt into blocks, and every block of rows meets every block of
anchors in a task.  There, rows are searched through an inverted index that leaves out
each row's leading components for as long as their norm is too small to reach the
threshold alone.  Scores add up over the indexed components; a row is dropped when its
score and the norms of what is left cannot reach the threshold, and finished exactly
otherwise.  The search starts with a high threshold and lowers it for the anchors that
have not found enough.  A task returns a few rows for each anchor, never all pairs.

Components are whole numbers: the given ones times ``scale``, rounded down.  Scores are
exact; those beyond a 64-bit number stop the job.  Rows with a null label, a null vector or a null or
non-finite component take no part.  Shorter vectors count as filled up with zeros.  An
anchor without other rows of its label has no rows in the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.tables import read, record_batch, written

#: Bytes of vectors in a block, at most.
BLOCK_BYTES = 1 << 25
_SLICE = 8
_SCORED = pa.schema([("anchor", pa.int64()), ("item", pa.int64()), ("score", pa.int64())])
_SCORED_SQL = "anchor long, item long, score long"


def _whole_numbers(vectors: pa.ChunkedArray, width: int, scale: int) -> np.ndarray:
    x = np.zeros((len(vectors), -(-width // _SLICE) * _SLICE))
    lengths = pc.list_value_length(vectors).to_numpy()
    x[np.arange(x.shape[1]) < lengths[:, None]] = pc.list_flatten(vectors).to_numpy()
    return np.floor(scale * x)


class Index:
    """Rows that can be searched for inner products of at least a threshold."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        squares = (rows.astype(float) ** 2).reshape(len(rows), -1, _SLICE).sum(axis=2)
        #: The norm of each row's components before every slice, and of all of them.
        self.norms = np.sqrt(np.c_[np.zeros(len(rows)), np.cumsum(squares, axis=1)])

    def search(self, anchors: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of all pairs that reach their anchor's threshold."""
        lengths = np.sqrt(np.cumsum((anchors.astype(float) ** 2).reshape(len(anchors), -1, _SLICE).sum(axis=2), axis=1))
        lengths = np.c_[np.zeros(len(anchors)), lengths] * (1 + 1e-9)
        # the leading slices that cannot reach the lowest threshold alone stay out
        left_out = (self.norms[:, 1:] * lengths[:, 1:].max(axis=0) < least.min()).sum(axis=1)
        order = np.argsort(left_out, kind="stable")
        rows, left_out = self.rows[order], left_out[order]
        score = np.zeros((len(anchors), len(rows)), self.rows.dtype)
        for k in range(rows.shape[1] // _SLICE):
            indexed, part = np.searchsorted(left_out, k, "right"), slice(k * _SLICE, (k + 1) * _SLICE)
            score[:, :indexed] += anchors[:, part] @ rows[:indexed, part].T
        rest = lengths[:, left_out] * self.norms[order, left_out]
        i, j = np.nonzero(score + rest >= least[:, None])
        found = score[i, j]
        for k in range(left_out[j].max(initial=0)):
            some, part = left_out[j] > k, slice(k * _SLICE, (k + 1) * _SLICE)
            found[some] += (anchors[i[some], part] * rows[j[some], part]).sum(axis=1)
        enough = found >= least[i]
        return i[enough], order[j[enough]], found[enough]


def _first(i: np.ndarray, item: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` best of each ``i`` are; equal scores go by the smaller item."""
    order = np.lexsort((item, -score, i))
    place = np.arange(len(order)) - np.searchsorted(i[order], i[order])
    return order[place < k]


def _best_of_label(anchors: dict, rows: dict, k: int) -> Iterator[tuple]:
    """The ``k`` best rows of each anchor's own label."""
    for label in np.unique(anchors["label"]):
        own, same = np.flatnonzero(anchors["label"] == label), np.flatnonzero(rows["label"] == label)
        if not len(same):
            continue
        index, items = Index(rows["x"][same]), rows["item"][same]
        longest = index.norms[:, -1].max()
        for share in (0.8, 0.5, 0.25, -np.inf):
            if not len(own):
                break
            x = anchors["x"][own]
            least = share * longest * np.linalg.norm(x.astype(float), axis=1) if share > 0 else np.full(len(own), -np.inf)
            i, j, score = index.search(x, least)
            other = items[j] != anchors["item"][own[i]]
            i, j, score = i[other], j[other], score[other]
            full = (np.bincount(i, minlength=len(own)) >= k) | (share < 0)
            at = _first(i, items[j], score, k)
            at = at[full[i[at]]]
            yield anchors["item"][own[i[at]]], items[j[at]], score[at]
            own = own[~full]


def _best_in_windows(anchors: dict, rows: dict, k: int, share: int) -> Iterator[tuple]:
    """For each positive, the ``k`` best rows of other labels that score at most as
    high as it does, and at least ``share`` percent of that."""
    index, items = Index(rows["x"]), rows["item"]
    tops = anchors["positives"]  # missing ones are -1; below 0, no score is in a window
    left = np.flatnonzero(tops.max(axis=1) >= 0)
    lowest = np.where(tops >= 0, tops, tops.max(axis=1, keepdims=True))[left].min(axis=1).astype(float)
    for step in (0.97, 0.9, share / 100):
        if not len(left):
            break
        last = step == share / 100
        least = step * lowest * (1 - 1e-9)
        i, j, score = index.search(anchors["x"][left], least)
        other = rows["label"][j] != anchors["label"][left[i]]
        i, j, score = i[other], j[other], score[other]
        picked, full = [], np.ones(len(left), bool)
        for top in tops[left].T:
            inside = np.flatnonzero((100 * score <= 100 * top[i]) & (100 * score >= share * top[i]))
            picked.append(inside[_first(i[inside], items[j[inside]], score[inside], k)])
            full &= (np.bincount(i[inside], minlength=len(left)) >= k) | ~(top >= 0)
        full |= last
        at = np.unique(np.concatenate(picked))
        at = at[full[i[at]]]
        yield anchors["item"][left[i[at]]], items[j[at]], score[at]
        left, lowest = left[~full], lowest[~full]


def _met(find: Callable[[dict, dict], Iterator[tuple]], scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """One block of anchors against one block of rows, a few hundred anchors at a time."""

    def run(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = []
        if anchors.num_rows and rows.num_rows:
            width = max(pc.max(pc.list_value_length(t["embedding"])).as_py() for t in (anchors, rows))
            sides = []
            for t in (anchors, rows):
                sides.append({"item": t["item"].to_numpy(), "label": t["label"].to_numpy(), "x": _whole_numbers(t["embedding"], width, scale)})
            if "positives" in anchors.column_names:
                sides[0]["positives"] = np.array(anchors["positives"].to_pylist())
            if np.abs(sides[0]["x"]).max(initial=0) * np.abs(sides[1]["x"]).max(initial=0) * width >= 2.0**53:
                for side in sides:  # beyond what doubles hold exactly
                    side |= {c: np.vectorize(int, otypes=[object])(side[c]) for c in ("x", "positives") if c in side}
            few = max(1, (1 << 22) // rows.num_rows)
            for start in range(0, anchors.num_rows, few):
                found += find({name: column[start : start + few] for name, column in sides[0].items()}, sides[1])
        columns = [np.concatenate(c).astype(np.int64) for c in zip(*found, strict=True)] or [[], [], []]
        return pa.Table.from_batches([record_batch(_SCORED, columns)])

    return run


def _joined(anchors: DataFrame, rows: DataFrame, blocks: tuple[int, int], find: Callable, scale: int) -> DataFrame:
    """Every block of anchors with every block of rows."""
    n_anchor_blocks, n_row_blocks = blocks
    deal = {True: ("anchor_block", n_anchor_blocks, "row_block", n_row_blocks), False: ("row_block", n_row_blocks, "anchor_block", n_anchor_blocks)}

    def dealt(df: DataFrame, anchor: bool) -> DataFrame:
        own, n_own, other, n_other = deal[anchor]
        return df.withColumn(own, F.pmod(F.xxhash64("item"), F.lit(n_own)).cast("int")).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))))

    keys = ["anchor_block", "row_block"]
    anchors = anchors.toDF(*anchors.columns)  # columns apart from those of the rows
    return dealt(anchors, True).groupBy(keys).cogroup(dealt(rows, False).groupBy(keys)).applyInArrow(_met(find, scale), _SCORED_SQL)


def hard_negatives(vectors: DataFrame, is_anchor: str, n_positives: int = 5, n_negatives: int = 5, share: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``.  ``is_anchor`` is a condition
    on ``vec_id``.  A negative scores from ``share`` percent of its positive's score to all of it.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where("vec_id is not null and label is not null").where(finite).select(
        F.col("vec_id").cast("long").alias("item"), F.col("label").cast("long").alias("label"), "embedding", F.expr(is_anchor).alias("is_anchor")
    )
    size = rows.agg(F.count("*"), F.count_if("is_anchor"), F.max(F.size("embedding"))).first()
    n_rows, n_anchors, width = (int(x or 0) for x in size)
    per_block = max(BLOCK_BYTES // (8 * max(width, 1)), 1)
    # small tables are cut finer, to keep all cores busy
    blocks = 1 + n_anchors // per_block, 1 + max(n_rows // per_block, min(n_rows // 2048, 32))
    anchors, rows = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")

    order = [F.col("score").desc(), F.col("item")]
    best = _joined(anchors, rows, blocks, lambda a, r: _best_of_label(a, r, n_positives), scale)
    best = best.withColumn("place", F.row_number().over(Window.partitionBy("anchor").orderBy(*order))).where(F.col("place") <= n_positives)
    best = written(best, "positives")

    scores = best.groupBy("anchor").agg(F.map_from_entries(F.collect_list(F.struct("place", "score"))).alias("by_place"))
    tops = F.array(*(F.coalesce(F.try_element_at("by_place", F.lit(k + 1)), F.lit(-1)) for k in range(n_positives)))
    with_tops = anchors.join(scores.select(F.col("anchor").alias("item"), tops.alias("positives")), "item")
    near = written(_joined(with_tops, rows, blocks, lambda a, r: _best_in_windows(a, r, n_negatives, share), scale), "negatives")

    negatives = near.select("anchor", F.col("item").alias("negative_id"), F.col("score").alias("negative_score"))
    pairs = best.select("anchor", F.col("item").alias("positive_id"), F.col("score").alias("positive_score")).join(negatives, "anchor")
    low, high = (F.col(c).cast("decimal(20,0)") for c in ("negative_score", "positive_score"))
    pairs = pairs.where((share * high <= 100 * low) & (low <= high))
    by_score = Window.partitionBy("anchor", "positive_id").orderBy(F.col("negative_score").desc(), "negative_id")
    ranked = pairs.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= n_negatives)
    return ranked.select(F.col("anchor").alias("anchor_id"), "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def hard_negative_report(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth row of ``embeddings`` among all rows.

    One label in seven is moved on by one, as a stand-in for wrongly labelled rows."""
    vectors = read(spark, root, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(vectors.withColumn("label", moved), "vec_id % 100 = 0")
