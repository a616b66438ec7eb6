"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  Three letters in a row are bound into
one vector: the first two are rotated by two and one places, and all three multiplied.
A text is the sum of its letter triples' vectors, a language the sum of its texts'
unit vectors, and the cosine of the two says how alike they are.

Letters are lower-cased; anything else ends a word, and a word's ends count as letters.
Texts of a language add up task by task, so that one common language loads no task.

A text that is null or has no letter is ``und`` with a score of 0.  So is every text if
there was nothing to learn from.  Equal scores go to the first language by name.  Rows
with a null language are not learned from.  Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import read, record_batch, rows_of
from wearline.llm.words import mix

DIMENSIONS = 1024
UNKNOWN = "und"

_GROUP_LETTERS = 1 << 19
_SUMS = pa.schema([("lang", pa.string()), ("total", pa.list_(pa.float64()))])
_NAMED = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(k).isalpha() for k in range(0x110000)])


def _letter_vectors(letters: np.ndarray) -> np.ndarray:
    """The +1 and -1 of each code point, from hashes of it."""
    words = letters.astype(np.uint64)[:, None] * np.uint64(DIMENSIONS) + np.arange(DIMENSIONS // 64, dtype=np.uint64)
    bits = np.unpackbits(mix(mix(words)).view(np.uint8), axis=1)
    return (2 * bits.astype(np.int8) - 1).astype(np.int8)


def _letter_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The letter triples of all texts, and which text each is from."""
    codes, owners = [], []
    for k, text in enumerate(texts):
        points = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)
        points = np.where(_letters()[points], points, 0)
        # one mark between words, and one at either end of the text
        points = np.r_[0, points[(points > 0) | (np.roll(points, 1) > 0)], 0].astype(np.uint32)
        codes.append(points)
        owners.append(np.full(max(len(points) - 2, 0), k))
    triples = np.concatenate([np.lib.stride_tricks.sliding_window_view(x, 3) for x in codes if len(x) > 2] or [np.empty((0, 3), np.uint32)])
    owner = np.concatenate(owners)
    some = (triples > 0).any(axis=1)
    return triples[some].astype(np.uint64), owner[some]


def text_vectors(texts: list[str]) -> np.ndarray:
    """One unit vector for each text; zeros for one without letters."""
    return _vectors_and_triples(texts)[0]


def _vectors_and_triples(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each text's unit vector and its number of letter triples."""
    triples, owner = _letter_triples(texts)
    if not len(triples):
        return np.zeros((len(texts), DIMENSIONS), np.float32), np.zeros(len(texts), int)
    packed = triples @ np.array([1 << 42, 1 << 21, 1], np.uint64)
    kinds, kind = np.unique(packed, return_inverse=True)
    names = [(kinds >> np.uint64(shift)) & np.uint64((1 << 21) - 1) for shift in (42, 21, 0)]
    letters, place = np.unique(np.concatenate(names), return_inverse=True)
    vectors = _letter_vectors(letters)
    first, second, third = np.split(place, 3)
    total = np.zeros((len(texts), DIMENSIONS), np.float32)
    for start in range(0, len(kinds), 4096):
        own = slice(start, start + 4096)
        bound = np.roll(vectors, 2, axis=1)[first[own]] * np.roll(vectors, 1, axis=1)[second[own]] * vectors[third[own]]
        here = (kind >= start) & (kind < start + 4096)
        counts = np.bincount(owner[here] * 4096 + kind[here] - start, minlength=len(texts) * 4096).reshape(-1, 4096)[:, : len(bound)]
        total += counts.astype(np.float32) @ bound.astype(np.float32)
    return total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9), np.bincount(owner, minlength=len(texts))


def _groups(batches: Iterator[pa.RecordBatch], *columns: str) -> Iterator[list[tuple]]:
    """Rows in groups of a bounded total length; the text comes first."""
    group, size = [], 0
    for batch in batches:
        for row in rows_of(batch, *columns):
            group.append(row)
            size += len(row[0] or "") + 512
            if size > _GROUP_LETTERS:
                yield group
                group, size = [], 0
    if group:
        yield group


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for group in _groups(batches, "text", "lang"):
        texts, names = zip(*group, strict=True)
        vectors, names = text_vectors(list(texts)), np.array(names, object)
        for name in set(names):
            totals[name] = totals.get(name, 0) + vectors[names == name].sum(axis=0, dtype=float)
    yield record_batch(_SUMS, [list(totals), list(totals.values())])


def _add(sums: pa.Table) -> pa.Table:
    return pa.Table.from_batches([record_batch(_SUMS, [[sums["lang"][0].as_py()], [np.sum(sums["total"].to_pylist(), axis=0)]])])


def learn(docs: DataFrame) -> dict[str, np.ndarray]:
    """The unit profile of every value of ``lang``, from ``text``.

    The driver gets one vector for each language.
    """
    known = docs.where("lang is not null and text is not null").select("text", "lang")
    rows = known.mapInArrow(_sums, "lang string, total array<double>").groupBy("lang").applyInArrow(_add, "lang string, total array<double>").collect()
    totals = {name: np.array(total) for name, total in sorted(rows)}
    return {name: total / length for name, total in totals.items() if (length := np.linalg.norm(total))}


def identify(docs: DataFrame, profiles: dict[str, np.ndarray], held_out: Column) -> DataFrame:
    """``lang_pred`` and its cosine ``score`` for every row."""
    names = [*profiles, UNKNOWN]
    matrix = np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS).T

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _groups(batches, "text", "doc_id", "held_out"):
            texts, ids, held = zip(*group, strict=True)
            vectors = text_vectors(list(texts))
            scores = np.c_[np.clip(vectors @ matrix, 0, 1), np.zeros(len(texts))]
            best = np.where(vectors.any(axis=1), scores[:, : max(len(profiles), 1)].argmax(axis=1), len(profiles))
            yield record_batch(_NAMED, [ids, held, [names[k] for k in best], scores[np.arange(len(best)), best]])

    texts = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"))
    return texts.mapInArrow(run, "doc_id long, held_out boolean, lang_pred string, score double")


def least_scores(n_triples: np.ndarray, most: float = 0.1) -> np.ndarray:
    """The cosine that a text of so many letter triples must reach to be in a language.

    Sentences of n triples have cosines around the root of n / (n + 200) with their
    language's profile.  Half of that is asked for, less three standard deviations of
    unrelated vectors' cosines, and never more than ``most``.
    """
    return np.minimum(np.sqrt(n_triples / (n_triples + 200)) / 2 - 3 / np.sqrt(DIMENSIONS), most)


def in_known_language(docs: DataFrame, profiles: dict[str, np.ndarray], least_score: float = 0.1) -> DataFrame:
    """The rows of ``docs`` whose text has letters and resembles a profile a little.

    Longer texts have to resemble one more, up to a cosine of ``least_score``.  Without
    profiles there is nothing to compare with, and every text that has letters stays.
    """
    matrix = np.array(list(profiles.values()), np.float32).reshape(-1, DIMENSIONS).T

    @F.arrow_udf("boolean")
    def known(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            kept = []
            for group in _groups([pa.RecordBatch.from_arrays([batch], ["text"])], "text"):
                vectors, n_triples = _vectors_and_triples([text or "" for (text,) in group])
                alike = (vectors @ matrix).max(axis=1) >= least_scores(n_triples, least_score) if profiles else True
                kept += ((n_triples > 0) & alike).tolist()
            yield pa.array(kept, pa.bool_())

    # only the text goes to Python, and one answer a row comes back
    return docs.where(known("text"))


def is_held_out(key: str = "doc_id") -> Column:
    """One row in four, by a hash of its id."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % 4 == 2, F.lit(False))


def language_report(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read(spark, root, "documents")
    return identify(docs, learn(docs.where(~is_held_out())), is_held_out())
