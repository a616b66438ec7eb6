"""Best-fit packing of token sequences into training windows.

Documents are cut into pieces of at most ``capacity`` tokens.  Best-fit decreasing
takes the pieces from long to short and puts each into the open sequence with the
least room that still holds it; a segment tree over the amounts of room finds that
sequence in logarithmic time.

Pieces of one length are alike, so the plan needs only how many there are of each.
That is a table of at most ``capacity`` numbers for any corpus, and sequences with
equal room are handled as ranges.  The plan says: of the pieces of this length,
numbers m to n go to sequences x onwards, behind so many tokens.  Spark numbers
the pieces of each length, task by task, and looks their places up.

A null text counts as empty.  An empty text still has the end token and takes one
place.  Ties between equal lengths are settled by the order of the files.  Rows that
repeat an id are packed as separate rows.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.tables import id_and_bytes, read, record_batch, rows_of, written
from wearline.llm.tokens import word_tokenizer

CAPACITY = 4096
END_TOKEN = 1

_PIECES = pa.schema(
    [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("part", pa.int64()), ("number", pa.int64())]
)
_PIECES_TYPE = "doc_id long, piece int, start long, length long, ids_crc32 long, part long, number long"


class OpenSequences:
    """Open sequences by their room: a segment tree says which rooms occur."""

    def __init__(self, capacity: int) -> None:
        self.leaves = 1 << capacity.bit_length()
        self.tree = np.zeros(2 * self.leaves, np.int32)
        self.ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = room + self.leaves
        self.tree[node] = bool(self.ranges[room])
        while node > 1:
            node //= 2
            self.tree[node] = self.tree[2 * node] | self.tree[2 * node + 1]

    def put(self, room: int, first: int, count: int) -> None:
        self.ranges[room].append((first, count))
        self._mark(room)

    def take(self, room: int, most: int) -> tuple[int, int]:
        first, count = self.ranges[room].pop()
        if count > most:
            self.ranges[room].append((first + most, count - most))
        self._mark(room)
        return first, min(count, most)

    def tightest(self, length: int) -> int | None:
        """The least room of at least ``length`` that an open sequence has."""
        node = length + self.leaves
        while not self.tree[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        return node - self.leaves


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int]]:
    """Rows of (length, number of its first piece, first sequence, offset) for
    ``counts`` pieces of each length, by length and number."""
    open_sequences, used, plan = OpenSequences(capacity), 0, []
    for length in sorted(counts, reverse=True):
        placed = 0
        while placed < counts[length]:
            room = open_sequences.tightest(length)
            if room is None:
                # as many at once as new sequences hold
                room, each = capacity, capacity // length
                first, n = used, -(-(counts[length] - placed) // each)
                used += n
                open_sequences.put(room, first, n)
            first, n = open_sequences.take(room, counts[length] - placed)
            plan.append((length, placed, first, capacity - room))
            placed += n
            if room > length:
                open_sequences.put(room - length, first, n)
    return sorted(plan)


def _cut(definition: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, part = word_tokenizer(definition), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for batch in batches:
            out = []
            texts = (data for _, data in rows_of(batch, "doc_id", "data"))
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts), strict=True):
                ids = np.append(ids, END_TOKEN).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    own = ids[start : start + capacity]
                    out.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), part, int(seen[len(own)])))
                    seen[len(own)] += 1
            yield record_batch(_PIECES, list(zip(*out, strict=True)) or [[]] * 7)

    return run


def _placed(plan: list[tuple[int, int, int, int]]):
    length, number, sequence, offset = (np.array(x, np.int64) for x in zip(*plan, strict=True)) if plan else [np.empty(0, np.int64)] * 4

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own_length, own_number = (batch.column(name).to_numpy() for name in ("length", "number"))
            row = np.empty(len(own_length), np.int64)
            for value in np.unique(own_length):
                first, last = np.searchsorted(length, [value, value + 1])
                mine = own_length == value
                row[mine] = first + np.searchsorted(number[first:last], own_number[mine], side="right") - 1
            columns = [batch.column(k) for k in range(5)] + [pa.array(sequence[row] + own_number - number[row]), pa.array(offset[row])]
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:5], "sequence_id", "offset"])

    return run


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its ``sequence_id`` and ``offset``."""
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = file.read()
    pieces = written(id_and_bytes(docs).mapInArrow(_cut(definition, capacity), _PIECES_TYPE), "pieces")
    by_part = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_part.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    counts = {length: n for length, n in pieces.groupBy("length").agg(F.count("*")).collect()}
    numbered = pieces.join(starts, ["length", "part"]).withColumn("number", F.col("number") + F.col("before"))
    ordered = numbered.select("doc_id", "piece", "start", "length", "ids_crc32", "number")
    return ordered.mapInArrow(_placed(best_fit_plan(counts, capacity)), "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")


def packing_plan(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of each document goes, in sequences of 4,096 tokens."""
    return pack(read(spark, root, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
