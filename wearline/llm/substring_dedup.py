"""Removal of passages that occur earlier in the corpus, by seed and extend.

A passage repeats when at least ``window`` consecutive words of it also start
earlier: in a document with a smaller id, or earlier in the same one.

1. Seeds.  Every window of words has an anchor, the least hash among the short
   word runs in it.  Equal windows have equal anchors wherever they stand, and
   neighbouring windows mostly share theirs, so there are few to send.
   Documents are taken in blocks of neighbouring ids, and a block sends each
   anchor once, to the task that owns its hash range.
2. Anchors that several blocks hold are marked in a bit table of fixed size.  An
   anchor marked by chance costs time and changes no result.
3. Extension.  Around marked anchors, blocks send the hashes of all windows that
   contain them, once each.  The owners answer each block with those that an
   earlier block has.
4. Each block meets its answers and looks for repeats within itself.  Overlapping windows join into maximal repeats,
   and their words go.

However common a passage is, a task gets it once per block, never once per copy.

Null and empty texts have no words.  Texts shorter than a window lose nothing.
Rows without an id are left out.  Rows that repeat an id are taken in the order
of their texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import id_and_bytes, read, record_batch, rows_of, written
from wearline.llm.words import hash_texts, sequence_hashes, sliding_minimum

#: Consecutive ids that form a block.
BLOCK_IDS = 256
#: Words of the runs among which a window's anchor is chosen.
ANCHOR_WORDS = 8
#: Bits of the table of repeated anchors, as a power of two: 8 MB.
TABLE_BITS = 26

_SENT = pa.schema([("owner", pa.int32()), ("block", pa.int64()), ("hashes", pa.binary())])
_SENT_TYPE = "owner int, block long, hashes binary"
_KEPT = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_removed", pa.int64()), ("repeats", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))), ("text", pa.binary())])
_KEPT_TYPE = "doc_id long, n_words long, n_removed long, repeats array<struct<first:long,last:long>>, text binary"

#: Words hashed before a block's windows are sent on.
_FLUSH_WORDS = 1 << 21


def anchors(words: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window."""
    if len(words) < window:
        return np.empty(0, np.uint64)
    return sliding_minimum(sequence_hashes(words, ANCHOR_WORDS), window - ANCHOR_WORDS + 1)


def _deal(block: int, hashes: np.ndarray, owner_bits: int) -> Iterator[tuple]:
    """One row for each owner, with the hashes of its range."""
    hashes = np.unique(hashes)
    borders = np.searchsorted(hashes, np.arange(1, 1 << owner_bits, dtype=np.uint64) << np.uint64(64 - owner_bits)) if owner_bits else []
    for owner, part in enumerate(np.split(hashes, borders)):
        if len(part):
            yield owner, block, part.tobytes()


def _sender(window: int, owner_bits: int, marked: np.ndarray | None):
    """Sends the anchors, or, given marked ones, the windows around them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[np.ndarray]] = {}

        def flush() -> pa.RecordBatch:
            rows = [row for block, parts in held.items() for row in _deal(block, np.concatenate(parts), owner_bits)]
            held.clear()
            return record_batch(_SENT, list(zip(*rows, strict=True)) or [[]] * 3)

        size = 0
        for batch in batches:
            texts = (data for _, data in rows_of(batch, "doc_id", "data"))
            for doc_id, words in zip(batch.column(0).to_pylist(), hash_texts(texts), strict=True):
                found = anchors(words, window)
                if marked is not None and len(found):
                    cells = found >> np.uint64(64 - TABLE_BITS)
                    hit = (marked[(cells >> np.uint64(3)).astype(np.int64)] >> (cells & np.uint64(7)).astype(np.uint8)) & 1
                    found = sequence_hashes(words, window)[hit.astype(bool)]
                if len(found):
                    held.setdefault(doc_id // BLOCK_IDS, []).append(np.unique(found))
                size += len(words)
                if size > _FLUSH_WORDS:
                    yield flush()
                    size = 0
        yield flush()

    return run


def _gathered(sent: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """An owner's hashes in order, each with its blocks in order."""
    parts = [np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]
    blocks = np.repeat(sent["block"].to_numpy(), [len(part) for part in parts])
    hashes = np.concatenate(parts)
    order = np.lexsort((blocks, hashes))
    return hashes[order], blocks[order]


def _marks(owner_bits: int):
    """An owner's slice of the bit table: anchors that were sent more than once."""
    width = 1 << (TABLE_BITS - owner_bits)

    def run(sent: pa.Table) -> pa.Table:
        owner = sent["owner"][0].as_py()
        hashes = np.sort(np.concatenate([np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]))
        repeated = hashes[1:][hashes[1:] == hashes[:-1]]
        bits = np.zeros(width, np.uint8)
        bits[(repeated >> np.uint64(64 - TABLE_BITS)).astype(np.int64) - owner * width] = 1
        return pa.table({"owner": pa.array([owner], pa.int32()), "bits": [np.packbits(bits, bitorder="little").tobytes()]})

    return run


def _answers(sent: pa.Table) -> pa.Table:
    """For each block, the windows that an earlier block has."""
    hashes, blocks = _gathered(sent)
    new = np.r_[True, hashes[1:] != hashes[:-1]]
    later = blocks > blocks[np.flatnonzero(new)][np.cumsum(new) - 1]
    hashes, blocks = hashes[later], blocks[later]
    order = np.argsort(blocks, kind="stable")
    names, starts = np.unique(blocks[order], return_index=True)
    parts = np.split(hashes[order], starts[1:]) if len(names) else []
    return pa.table({"block": pa.array(names, pa.int64()), "known": pa.array([x.tobytes() for x in parts], pa.binary())})


def _repeated(windows: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which windows are known or stand further up in the same array."""
    order = np.argsort(windows, kind="stable")
    again = np.zeros(len(windows), bool)
    again[order[1:]] = windows[order[1:]] == windows[order[:-1]]
    if len(known):
        again |= known[np.minimum(np.searchsorted(known, windows), len(known) - 1)] == windows
    return again


def _remover(window: int):
    """A block's documents without the words of repeated windows."""

    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        known = np.unique(np.concatenate([np.empty(0, np.uint64), *(np.frombuffer(x, np.uint64) for x in answers["known"].to_pylist())]))
        rows = sorted(zip(docs["doc_id"].to_pylist(), docs["data"].to_pylist(), strict=True))
        hashed = list(hash_texts(data for _, data in rows))
        windows = [sequence_hashes(words, window) for words in hashed]
        again = _repeated(np.concatenate([np.empty(0, np.uint64), *windows]), known)
        out, at = [], 0
        for (doc_id, data), words, found in zip(rows, hashed, windows, strict=True):
            starts = np.flatnonzero(again[at : at + len(found)])
            at += len(found)
            change = np.zeros(len(words) + 1, np.int64)
            change[starts] += 1
            change[starts + window] -= 1
            removed = np.cumsum(change)[:-1] > 0
            edges = np.flatnonzero(np.diff(np.r_[False, removed, False])).reshape(-1, 2)
            kept = data.split()
            for first, last in edges[::-1]:
                del kept[first:last]
            out.append((doc_id, len(words), int(removed.sum()), [{"first": a, "last": b} for a, b in edges.tolist()], b" ".join(kept)))
        return pa.Table.from_batches([record_batch(_KEPT, list(zip(*out, strict=True)) or [[]] * 5)])

    return run


def without_repeats(docs: DataFrame, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, the maximal ``repeats`` as word
    ranges, and the ``text`` that is left, its words parted by one space."""
    spark = docs.sparkSession
    texts = id_and_bytes(docs).where("doc_id is not null")
    owner_bits = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length(), 16)

    sent = texts.mapInArrow(_sender(window, owner_bits, None), _SENT_TYPE)
    slices = sent.groupBy("owner").applyInArrow(_marks(owner_bits), "owner int, bits binary").collect()
    marked = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    width = len(marked) >> owner_bits
    for owner, bits in slices:
        marked[owner * width : (owner + 1) * width] = np.frombuffer(bits, np.uint8)

    sent = texts.mapInArrow(_sender(window, owner_bits, marked), _SENT_TYPE)
    answers = written(sent.groupBy("owner").applyInArrow(_answers, "block long, known binary"), "answers")
    block = F.floor(F.col("doc_id") / F.lit(BLOCK_IDS)).cast("long")
    blocks = texts.select(block.alias("block"), "doc_id", "data").groupBy("block")
    kept = blocks.cogroup(answers.groupBy("block")).applyInArrow(_remover(window), _KEPT_TYPE)
    return kept.withColumn("text", F.col("text").cast("string"))


def repeated_passage_report(spark: SparkSession, root: str) -> DataFrame:
    """Words of each document that lie in passages of 20 words seen before."""
    kept = without_repeats(read(spark, root, "documents"), window=20)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
