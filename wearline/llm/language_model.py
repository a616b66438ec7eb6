"""Perplexity by an interpolated, modified Kneser-Ney model of word sequences.

1. Tasks count the runs of ``order`` words of their texts and send each distinct run
   once to the task that owns the hash range of its context, the words before the last.
2. The owners add the counts up and write them as sorted hash arrays, one set of
   files per range, to the shared scratch folder.  They pass on, for every run without
   its first word, how many different words it follows.
3. The owners of these shorter runs do the same, and so on down to single words.
4. Scoring tasks map the files into memory.  The operating system shares and drops
   pages as needed, so a model may be far larger than an executor's memory.

A run's probability is its discounted count, plus the mass that discounting freed
times the probability of the run without its first word.  Shorter runs rest on the
number of different words before them rather than on their counts, except at the start
of a text, where nothing else can stand before them.  Single words fall back to an equal
share for every word and for all unknown ones together.

Null and empty texts are one token, the end.  Rows without an id are training rows.
Rows that repeat an id are scored, and learned from, row by row.  The scratch folder
must be mounted on all executors.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import id_and_bytes, read, record_batch, rows_of, written
from wearline.llm.words import hash_texts, mix
from wearline.session import local_path, scratch_path

#: Stand-ins for the words before and after a text.
BEFORE, AFTER = np.uint64(0x243F6A8885A308D3), np.uint64(0x13198A2E03707344)

_FLUSH_TOKENS = 1 << 21
_RUNS = pa.schema([("owner", pa.int32()), ("vocabulary", pa.binary()), ("contexts", pa.binary()), ("followers", pa.binary()), ("last", pa.binary()), ("counts", pa.binary()), ("totals", pa.binary()), ("sizes", pa.list_(pa.int64()))])
_RUNS_SQL = "owner int, vocabulary binary, contexts binary, followers binary, last binary, counts binary, totals binary, sizes array<long>"
_SCORES = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def _tokens(texts: list[bytes], order: int) -> tuple[list[np.ndarray], np.ndarray]:
    """The last ``order`` tokens up to each place of all texts, and where texts end."""
    words = list(hash_texts(text.lower() for text in texts))
    ends = np.cumsum([len(own) + 1 for own in words])
    run = [np.concatenate([x for own in words for x in (own, [AFTER])]) if words else np.empty(0, np.uint64)]
    while len(run) < order:
        before = np.roll(run[0], 1)
        before[np.r_[0, ends[:-1]][: len(words)]] = BEFORE
        run.insert(0, before)
    return run, ends


def _grouped(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...], most: int) -> Iterator[list[tuple]]:
    """Rows in groups of texts that end once they pass ``most`` bytes."""
    group, size = [], 0
    for batch in batches:
        for row in rows_of(batch, *columns):
            group.append(row)
            size += len(row[0])
            if size > most:
                yield group
                group, size = [], 0
    if group:
        yield group


def _borders(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Where sorted hashes pass from one owner to the next."""
    return np.searchsorted(hashes, np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)) if bits else np.empty(0, np.int64)


def chained(words: list[np.ndarray]) -> np.ndarray:
    """One hash for each run of words; a single word's is its own."""
    whole = words[0]
    for word in words[1:]:
        whole = mix(mix(whole) + word)
    return whole


def run_keys(run: list[np.ndarray], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of runs that start with their context's owner, and hashes of the contexts.

    A single word is its own context.
    """
    context = chained(run[:-1] or run)
    owner = context >> np.uint64(64 - bits) << np.uint64(64 - bits) if bits else np.uint64(0)
    return owner | (mix(mix(context) + run[-1]) >> np.uint64(bits)), context


def _number_type(n_words: int) -> np.dtype:
    return np.min_scalar_type(max(n_words - 1, 0))


def _parcels(run: list[np.ndarray], counts: np.ndarray, totals: np.ndarray | None, bits: int, sizes: list[int]) -> list[tuple]:
    """The distinct runs with their summed counts, in one row for each owner.

    Each row names its words once and then refers to them by number, and a context is
    named once for all words that follow it.  ``totals`` are left out where they equal
    the counts.  The first row carries ``sizes``.
    """
    keys, context = run_keys(run, bits)
    _, where, which = np.unique(keys, return_index=True, return_inverse=True)
    order = np.argsort(context[where], kind="stable")
    where, sums = where[order], [np.bincount(which, weights=x).astype(np.int64)[order] for x in (counts, totals) if x is not None]
    words, context = np.stack(run)[:, where], context[where]
    vocabulary, numbers = np.unique(words, return_inverse=True)
    numbers = numbers.reshape(words.shape)
    borders = np.r_[0, _borders(context, bits), len(context)]
    rows = []
    for owner in np.flatnonzero(np.diff(borders)):
        own = slice(borders[owner], borders[owner + 1])
        _, first, followers = np.unique(context[own], return_index=True, return_counts=True)
        used = np.zeros(len(vocabulary), dtype=bool)
        used[numbers[:, own]] = True
        local = (np.cumsum(used) - 1).astype(_number_type(int(used.sum())))[numbers[:, own]]
        sent = [vocabulary[used], local[:-1][:, first], followers.astype(np.uint32), local[-1], *(x[own] for x in sums)]
        rows.append((int(owner), *(x.tobytes() for x in sent), *([b""] * (totals is None)), [0] * len(sizes) if rows else sizes))
    return rows


def _count_runs(order: int, bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, ("data",), 6 * _FLUSH_TOKENS):
            words, _ = _tokens([text for (text,) in group], order)
            yield record_batch(_RUNS, list(zip(*_parcels(words, np.ones(len(words[0])), None, bits, []), strict=True)))

    return run


def _sent_words(sent: pa.Table, length: int) -> list[np.ndarray]:
    """The words of all runs that an owner received."""
    runs = []
    for vocabulary, contexts, followers, last in zip(*(sent[x].to_pylist() for x in ("vocabulary", "contexts", "followers", "last")), strict=True):
        words = np.frombuffer(vocabulary, np.uint64)
        kind = _number_type(len(words))
        times = np.frombuffer(followers, np.uint32)
        before = np.frombuffer(contexts, kind).reshape(length - 1, len(times))
        runs.append(words[np.vstack([np.repeat(before, times, axis=1), np.frombuffer(last, kind)])])
    return list(np.concatenate(runs, axis=1))


def _slot_bits(n_keys: int) -> int:
    """Leading bits that tell sorted keys apart to about eight a slot."""
    return max(n_keys.bit_length() - 4, 0)


def _slots_and_rests(keys: np.ndarray, bits: int, slot_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each key after its owner's: the slot, and the 32 bits that follow."""
    keys = keys << np.uint64(bits)
    slots = (keys >> np.uint64(64 - slot_bits)).astype(np.int64) if slot_bits else np.zeros(len(keys), np.int64)
    return slots, ((keys << np.uint64(slot_bits)) >> np.uint64(32)).astype(np.uint32)


def _save(folder: str, kind: str, owner: int, keys: np.ndarray, columns: list[np.ndarray], bits: int) -> None:
    """Files that appear whole or not at all, also when a task is repeated.

    Sorted keys share their leading bits, so these are stored once a slot, as the place
    where the slot starts, and by key only the 32 bits after them.  A run that was never
    seen passes for another with a chance of about two in a billion.  Single words, whose
    counts are reported, keep whole hashes.  Few values differ, so each distinct row of
    them is stored once, and its number by key.
    """
    _, where, which = np.unique(chained([x.astype(np.uint64) for x in columns]), return_index=True, return_inverse=True)
    starts = np.zeros(0, np.int64)
    if kind != "words":
        slot_bits = _slot_bits(len(keys))
        slots, keys = _slots_and_rests(keys, bits, slot_bits)
        starts = np.searchsorted(slots, np.arange((1 << slot_bits) + 1)).astype(np.min_scalar_type(len(keys)))
    for name, array in (("starts", starts), ("keys", keys), ("rows", which.astype(np.min_scalar_type(len(where)))), ("values", np.stack(columns, axis=1)[where])):
        path = f"{folder}/{kind}-{owner}-{name}.npy"
        unfinished = f"{path}.{uuid.uuid4().hex}"
        with open(unfinished, "wb") as file:
            np.save(file, array)
        os.replace(unfinished, path)


def _joined(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x, kind) for x in column.to_pylist()])


def _by_size(counts: np.ndarray) -> list[int]:
    """How many are 1, 2, 3 and 4."""
    return [int((counts == k).sum()) for k in (1, 2, 3, 4)]


def _store_runs(folder: str, length: int, bits: int):
    def run(sent: pa.Table) -> pa.Table:
        owner = sent["owner"][0].as_py()
        words = _sent_words(sent, length)
        counts, totals = _joined(sent["counts"], np.int64), _joined(sent["totals"], np.int64)
        keys, where, which = np.unique(run_keys(words, bits)[0], return_index=True, return_inverse=True)
        counts = np.bincount(which, weights=counts).astype(np.int64)
        totals = np.bincount(which, weights=totals).astype(np.int64) if len(totals) else counts
        words = [x[where] for x in words]
        _save(folder, f"runs-{length}", owner, keys, [counts], bits)
        names, context = np.unique(chained(words[:-1]), return_inverse=True)
        _save(folder, f"contexts-{length}", owner, names, [np.bincount(context, weights=w) for w in (counts, counts == 1, counts == 2, counts > 2)], bits)
        # only the start of a text stands before the start of a text
        before = np.where(words[1] == BEFORE, counts, 1)
        sizes = [*_summed(sent["sizes"]), *_by_size(counts)]
        return pa.Table.from_batches([record_batch(_RUNS, list(zip(*_parcels(words[1:], before, totals, bits, sizes), strict=True)))])

    return run


def _summed(sizes: pa.ChunkedArray) -> list[int]:
    return np.sum(sizes.to_pylist(), axis=0).astype(int).tolist()


def _store_words(folder: str):
    def run(sent: pa.Table) -> pa.Table:
        owner = sent["owner"][0].as_py()
        words, which = np.unique(_sent_words(sent, 1)[0], return_inverse=True)
        before, total = (np.bincount(which, weights=_joined(sent[x], np.int64)) for x in ("counts", "totals"))
        _save(folder, "words", owner, words, [total, before], 0)
        facts = {"n_words": len(words), "n_tokens": int(total.sum()), "n_pairs": int(before.sum())}
        return pa.table({k: [v] for k, v in facts.items()} | {"sizes": pa.array([[*_summed(sent["sizes"]), *_by_size(before)]], pa.list_(pa.int64()))})

    return run


def discounts(sizes: list[int]) -> np.ndarray:
    """What is taken off counts of 0, 1, 2 and more, from how many counts are 1 to 4.

    Where a size is missing, as in a tiny corpus, half a count is taken off.
    """
    taken = [0.0]
    for k in (1, 2, 3):
        if all(sizes[:2]) and sizes[k - 1] and sizes[k]:
            share = sizes[0] / (sizes[0] + 2 * sizes[1])
            taken.append(min(max(k - (k + 1) * share * sizes[k] / sizes[k - 1], 0.05), k))
        else:
            taken.append(0.5)
    return np.array(taken)


@lru_cache(maxsize=4096)
def _mapped(folder: str, kind: str, owner: int) -> tuple[np.ndarray, ...] | None:
    path = f"{folder}/{kind}-{owner}"
    if not os.path.exists(f"{path}-values.npy"):
        return None
    return *(np.load(f"{path}-{name}.npy", mmap_mode="r") for name in ("starts", "keys", "rows")), np.load(f"{path}-values.npy")


def _places(starts: np.ndarray, keys: np.ndarray, wanted: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted hash stands among the stored ones, and whether it does."""
    if len(starts):
        slots, wanted = _slots_and_rests(wanted, bits, _slot_bits(len(keys)))
        low, end = starts[slots].astype(np.int64), starts[slots + 1].astype(np.int64)
        high = end
        # all wanted hashes halve their slots together
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (keys[np.minimum(middle, len(keys) - 1)] < wanted)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
    else:
        low, end = np.searchsorted(keys, wanted), len(keys)
    place = np.minimum(low, len(keys) - 1)
    return place, (low < end) & (keys[place] == wanted)


def _look_up(folder: str, kind: str, hashes: np.ndarray, bits: int, width: int) -> np.ndarray:
    """The stored values of each hash, zeros where there is none."""
    distinct, which = np.unique(hashes, return_inverse=True)
    values = np.zeros((len(distinct), width))
    borders = np.r_[0, _borders(distinct, bits), len(distinct)]
    for owner in np.flatnonzero(np.diff(borders)):
        if stored := _mapped(folder, kind, int(owner)):
            own = distinct[borders[owner] : borders[owner + 1]]
            starts, keys, rows, known = stored
            place, hit = _places(starts, keys, own, bits)
            values[np.flatnonzero(hit) + borders[owner]] = known[rows[place[hit]]]
    return values[which]


class RunModel:
    """The stored counts, and the few numbers that turn them into probabilities.

    ``sizes`` has the numbers of counts of 1 to 4 for single words, pairs and so on.
    """

    def __init__(self, folder: str, bits: int, n_words: int, n_tokens: int, n_pairs: int, sizes: list[list[int]]) -> None:
        self.folder, self.bits, self.order = folder, bits, len(sizes)
        self.n_words, self.n_tokens, self.n_pairs = n_words, n_tokens, n_pairs
        self.discounts = [discounts(own) for own in sizes]
        self.freed = float(self.discounts[0][1:] @ [*sizes[0][:2], n_words - sum(sizes[0][:2])])

    def probabilities(self, *run: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each last word's probability after the ones before it, and its plain count."""
        total, before = _look_up(self.folder, "words", run[-1], self.bits, 2).T
        off = self.discounts[0][np.minimum(before, 3).astype(int)]
        likely = (before - off + self.freed / (self.n_words + 1)) / self.n_pairs if self.n_pairs else np.ones(len(before))
        for length, taken in enumerate(self.discounts[1 : len(run)], 2):
            keys, names = run_keys(list(run[-length:]), self.bits)
            count = _look_up(self.folder, f"runs-{length}", keys, self.bits, 1)[:, 0]
            context = _look_up(self.folder, f"contexts-{length}", names, self.bits, 4)
            seen = np.maximum(context[:, 0], 1)
            rest = np.where(context[:, 0] > 0, context[:, 1:] @ taken[1:] / seen, 1.0)
            likely = (count - taken[np.minimum(count, 3).astype(int)]) / seen + rest * likely
        return likely, total


def train(docs: DataFrame, order: int = 3) -> RunModel:
    """The model of all runs of up to ``order`` words, two at least, in ``docs``."""
    if order < 2:
        raise ValueError("a model needs runs of two words at least")
    spark = docs.sparkSession
    path = scratch_path(spark, "language-model")
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"workers map the model's files into memory and cannot do so in {path}")
    folder = local_path(path)
    os.makedirs(folder, exist_ok=True)
    bits = min(max(int(spark.conf.get("spark.sql.shuffle.partitions")) - 1, 1).bit_length(), 12)
    runs = id_and_bytes(docs).select("data").mapInArrow(_count_runs(order, bits), _RUNS_SQL)
    for length in range(order, 1, -1):
        runs = runs.groupBy("owner").applyInArrow(_store_runs(folder, length, bits), _RUNS_SQL)
    words = written(runs.groupBy("owner").applyInArrow(_store_words(folder), "n_words long, n_tokens long, n_pairs long, sizes array<long>"), "words")
    facts = words.agg(F.sum("n_words"), F.sum("n_tokens"), F.sum("n_pairs"), *(F.sum(F.col("sizes")[k]) for k in range(4 * order))).first()
    n_words, n_tokens, n_pairs, *sizes = (x or 0 for x in facts)
    return RunModel(folder, bits, n_words, n_tokens, n_pairs, [sizes[k : k + 4] for k in range(4 * order - 4, -1, -4)])


def score(docs: DataFrame, model: RunModel, held_out: Column) -> DataFrame:
    """Per text: its tokens, those the model knows, and log10 probabilities by plain
    add-one word counts (``base_score``) and by the model (``score``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _grouped(batches, ("data", "doc_id", "held_out"), 1 << 22):
            texts, ids, held = zip(*group, strict=True)
            words, ends = _tokens(list(texts), model.order)
            likely, count = model.probabilities(*words)
            starts = np.r_[0, ends[:-1]]
            base = np.log10((count + 1) / (model.n_tokens + model.n_words + 1))
            sums = [np.add.reduceat(x, starts) for x in ((count > 0).astype(np.int64), base, np.log10(likely))]
            yield record_batch(_SCORES, [ids, held, ends - starts, *sums])

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double")


def perplexity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document's log10 probability, by a model of six sevenths of them."""
    docs = read(spark, root, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    model = train(docs.where(~held_out))
    scores = score(docs, model, held_out)
    return scores.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.n_tokens).cast("long").alias("train_tokens"), "base_score", "score")
