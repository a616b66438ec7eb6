"""Benchmark decontamination with a distributed positional inverted index.

``build_index`` cuts the corpus into segments of about a million words.  Each
segment is one row that holds, for every indexed term, the sorted list of its
positions.  A document lies in one segment, so a phrase never spans two.

``search`` reads the segments where they lie.  For a phrase it starts from the
rarest term's list and intersects it with the next lists, each shifted by the
term's place in the phrase.  With ``slack`` 0 the matches are exact phrases;
with a greater value every term may stand that many words off its place, which
gives proximity matches.

The benchmark is the query set.  It is read in blocks of bounded size, and only
its terms are indexed.

Null and empty texts have no words and match nothing.  Items without words are
never found.  Items with equal texts are found together.  Rows that repeat an
id are reported row by row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import id_and_bytes, read, record_batch, rows_of, written
from wearline.llm.words import ALPHANUMERIC, hash_texts

#: Words after which a segment ends.
SEGMENT_WORDS = 1 << 20
#: Words of the query set that one pass over the corpus looks for.
BLOCK_WORDS = 1 << 20

_INDEX = pa.schema(
    [("doc_ids", pa.list_(pa.int64())), ("doc_starts", pa.list_(pa.int64())), ("doc_words", pa.list_(pa.int64())), ("terms", pa.binary()), ("list_ends", pa.binary()), ("positions", pa.binary())]
)
_INDEX_TYPE = "doc_ids array<long>, doc_starts array<long>, doc_words array<long>, terms binary, list_ends binary, positions binary"
_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("items", pa.list_(pa.string()))]
)
_FOUND_TYPE = "doc_id long, n_words long, spans array<struct<first:long,last:long>>, items array<string>"


@dataclass
class Phrases:
    """Distinct phrases, laid end to end, and the items that hold each one."""

    words: np.ndarray
    starts: np.ndarray
    items: list[list[str]]

    @property
    def terms(self) -> np.ndarray:
        return np.unique(self.words)


def phrases(items: list[tuple[str, bytes]], window: int) -> Phrases:
    """Every run of ``window`` words of an item; a shorter item is one phrase."""
    holders: dict[bytes, set[str]] = {}
    for (item, _), words in zip(items, hash_texts((text.lower() for _, text in items), ALPHANUMERIC), strict=True):
        for start in range(max(len(words) - window + 1, min(len(words), 1))):
            holders.setdefault(words[start : start + window].tobytes(), set()).add(item)
    runs = [np.frombuffer(run, np.uint64) for run in holders]
    starts = np.cumsum([0] + [len(run) for run in runs])
    return Phrases(np.concatenate(runs or [np.empty(0, np.uint64)]), starts, [sorted(x) for x in holders.values()])


def _blocks(items: DataFrame, window: int) -> Iterator[Phrases]:
    block, size = [], 0
    for row in items.toLocalIterator():
        block.append((row["item"] or "", bytes(row["data"])))
        size += len(row["data"]) // 2
        if size > BLOCK_WORDS:
            yield phrases(block, window)
            block, size = [], 0
    yield phrases(block, window)


def build_index(texts: DataFrame, terms: np.ndarray, gap: int) -> DataFrame:
    """The index of ``terms`` over ``doc_id`` and ``data``, one row per segment.

    ``gap`` free positions part neighbouring documents.
    """

    def segment(ids: list, starts: list, counts: list, codes: list, places: list) -> pa.RecordBatch:
        code, place = np.concatenate(codes), np.concatenate(places)
        order = np.argsort(code, kind="stable")
        used, lengths = np.unique(code, return_counts=True)
        lists = [terms[used].tobytes(), np.cumsum(lengths).tobytes(), place[order].astype(np.int32).tobytes()]
        return record_batch(_INDEX, [[ids], [starts], [counts], *([x] for x in lists)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, starts, counts, codes, places, at = [], [], [], [], [], 0
        for batch in batches:
            texts = (data.lower() for _, data in rows_of(batch, "doc_id", "data"))
            for doc_id, words in zip(batch.column(0).to_pylist(), hash_texts(texts, ALPHANUMERIC), strict=True):
                code = np.minimum(np.searchsorted(terms, words), max(len(terms) - 1, 0))
                known = np.flatnonzero(terms[code] == words) if len(terms) else np.empty(0, np.int64)
                ids.append(doc_id)
                starts.append(at)
                counts.append(len(words))
                codes.append(code[known])
                places.append(known + at)
                at += len(words) + gap
                if at > SEGMENT_WORDS:
                    yield segment(ids, starts, counts, codes, places)
                    ids, starts, counts, codes, places, at = [], [], [], [], [], 0
        if ids:
            yield segment(ids, starts, counts, codes, places)

    return written(texts.mapInArrow(run, _INDEX_TYPE), "positions")


def _near(positions: np.ndarray, wanted: np.ndarray, slack: int) -> np.ndarray:
    """Which wanted places have a position within ``slack``."""
    first = np.searchsorted(positions, wanted - slack)
    return (first < len(positions)) & (positions[np.minimum(first, len(positions) - 1)] <= wanted + slack)


def _places(lists: list[np.ndarray], slack: int) -> np.ndarray:
    """Where a phrase starts, given its terms' positions in phrase order."""
    order = sorted(range(len(lists)), key=lambda k: len(lists[k]))
    rarest = order[0]
    starts = np.unique((lists[rarest].astype(np.int64) - rarest)[:, None] + np.arange(-slack, slack + 1))
    for k in order[1:]:
        if not len(starts):
            break
        starts = starts[_near(lists[k], starts + k, slack)]
    return starts


def search(index: DataFrame, wanted: Phrases, slack: int = 0) -> DataFrame:
    """Per indexed document: its words, the spans that phrases cover, and the
    items that those phrases belong to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                segment = {name: batch.column(k)[row].as_py() for k, name in enumerate(batch.schema.names)}
                terms, ends = np.frombuffer(segment["terms"], np.uint64), np.frombuffer(segment["list_ends"], np.int64)
                positions = np.frombuffer(segment["positions"], np.int32)
                lists = np.split(positions, ends[:-1]) if len(ends) else []
                starts = np.array(segment["doc_starts"])
                spans: list[list] = [[] for _ in starts]
                items: list[set[str]] = [set() for _ in starts]
                if len(terms) and len(wanted.words):
                    code = np.minimum(np.searchsorted(terms, wanted.words), len(terms) - 1)
                    whole = np.minimum.reduceat(terms[code] == wanted.words, wanted.starts[:-1])
                    for k in np.flatnonzero(whole):
                        first, last = wanted.starts[k], wanted.starts[k + 1]
                        for place in _places([lists[c] for c in code[first:last]], slack):
                            doc = max(np.searchsorted(starts, place, side="right") - 1, 0)
                            at = int(place - starts[doc])
                            spans[doc].append({"first": max(at - slack, 0), "last": at + int(last - first) + slack})
                            items[doc].update(wanted.items[k])
                yield record_batch(_FOUND, [segment["doc_ids"], segment["doc_words"], spans, [sorted(x) for x in items]])

    return index.mapInArrow(run, _FOUND_TYPE)


def covered_words(spans: Column, n_words: Column) -> Column:
    """How many words lie in any of the spans."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("total"))

    def add(done: Column, span: Column) -> Column:
        last = F.least(span["last"], n_words)
        fresh = F.greatest(last - F.greatest(span["first"], done["end"]), F.lit(0).cast("long"))
        return F.struct(F.greatest(done["end"], last).alias("end"), (done["total"] + fresh).alias("total"))

    return F.aggregate(F.array_sort(spans), start, add, lambda done: done["total"])


def contamination(docs: DataFrame, items: DataFrame, window: int = 13, one_in: int = 20) -> DataFrame:
    """How much of each document comes from the items ``item_id``, ``text``.

    A document is contaminated when a window of an item occurs in it and at
    least one in ``one_in`` of its words lies in such windows.
    """
    # ids may be null or repeated; written keys stay the same for every block
    rows = written(id_and_bytes(docs).withColumn("row", F.monotonically_increasing_id()), "texts")
    texts = rows.select(F.col("row").alias("doc_id"), "data")
    queries = items.select(F.col("item_id").cast("string").alias("item"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    found = []
    for wanted in _blocks(queries, window):
        found.append(search(build_index(texts, wanted.terms, gap=window), wanted))
    merged = [F.max("n_words").alias("n_words"), *(F.flatten(F.collect_list(c)).alias(c) for c in ("spans", "items"))]
    whole = reduce(DataFrame.union, found).groupBy(F.col("doc_id").alias("row")).agg(*merged).join(rows.select("row", "doc_id"), "row")
    hit = covered_words(F.col("spans"), F.col("n_words"))
    names = F.array_sort(F.array_distinct("items"))
    judged = whole.select("doc_id", "n_words", hit.alias("n_hit"), names.alias("items"))
    return judged.withColumn("contaminated", (F.col("n_hit") > 0) & (one_in * F.col("n_hit") >= F.col("n_words")))


def contamination_report(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in each document, and whether they make up 5 % of it."""
    found = contamination(read(spark, root, "documents"), read(spark, root, "benchmark"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
