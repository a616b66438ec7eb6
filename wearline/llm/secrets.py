"""Secrets in texts: known forms, and random strings by character Markov models.

Three forms are found by pattern: a value assigned to a name like ``password``, an
access key that starts with AKIA, and long hexadecimal runs.

Other keys have no form but look random.  Two Markov models of characters, one of
random strings and one of ordinary identifiers, say how likely each next character is.
A run of key characters counts as a secret when the first model explains it far better:
the log-likelihood ratio has to pass a sum and a mean per character.  Both models learn
from labelled samples.  Random strings are the values that the patterns find, and strings
drawn from the alphabets that keys are commonly written in.  Identifiers are all other runs,
and what results from joining the corpus's words by the usual habits: ``snake_case``,
``camelCase``, ``UPPER_CASE``, paths, dotted names, and numbers between words.

Positions are code points.  A null text counts as empty.  An empty text has no spans.
Without texts to learn from both models are equal and only the patterns find anything.  Rows that
repeat an id are reported row by row.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wearline.llm.tables import read, record_batch, rows_of

#: Kinds of spans in the order in which spans at one place are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")

_KEY_CHARACTERS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"
#: The number of each byte among the key characters; 0 for all others.
_NUMBER = np.zeros(256, np.int64)
_NUMBER[list(_KEY_CHARACTERS)] = np.arange(1, len(_KEY_CHARACTERS) + 1)
_STATES = len(_KEY_CHARACTERS) + 1

_UPPER, _LOWER, _DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: What keys are written in: hexadecimal digits, letters and digits, and Base64.
ALPHABETS = (
    _DIGITS + "abcdef", _DIGITS + "ABCDEF", _DIGITS + _LOWER, _DIGITS + _UPPER, _DIGITS + _UPPER + _LOWER,
    _DIGITS + _UPPER + _LOWER + "+/", _DIGITS + _UPPER + _LOWER + "-_",
)
#: Characters drawn from each alphabet.
SAMPLE_LENGTH = 100_000

#: The shortest random string, and the evidence asked for in all and per character.
LEAST_LENGTH = 20
LEAST_RATIO = 12.0
LEAST_MEAN_RATIO = 1.0

_COUNTS = pa.schema([("step", pa.int64()), ("secret", pa.int64()), ("ordinary", pa.int64())])
_FOUND = pa.schema([("doc_id", pa.int64()), ("spans", pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])))])
_FOUND_TYPE = "doc_id long, spans array<struct<kind:string,start:long,end:long>>"


def known_forms(text: str) -> list[tuple[int, int, int, int]]:
    """Start, number of the kind, end, and start of the value, in order."""
    found = [(m.start(), 0, m.end(), m.start(1)) for m in _ASSIGN.finditer(text) if m.end() - m.start(1) >= 6]
    found += [(m.start(), 1, m.end(), m.start()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m.start()) for m in _HEX.finditer(text)]
    return sorted(found)


def _steps(text: str) -> np.ndarray:
    """For each place, the number of the step from the character before to its own.

    The last step leaves the text.
    """
    # one byte for each code point; those beyond Latin-1 become a question mark
    states = np.r_[0, _NUMBER[np.frombuffer(text.encode("latin-1", "replace"), np.uint8)], 0]
    return states[:-1] * _STATES + states[1:]


def _count_steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    size = _STATES * _STATES
    secret, every = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for batch in batches:
        for (text,) in rows_of(batch, "text"):
            steps = _steps(text)
            every += np.bincount(steps, minlength=size)
            inside = np.zeros(len(steps), bool)
            for _, _, end, value in known_forms(text):
                inside[value + 1 : end] = True
            if inside.any():
                secret += np.bincount(steps[inside], minlength=size)
    used = np.flatnonzero(every)
    yield record_batch(_COUNTS, [used, secret[used], (every - secret)[used]])


def sample_steps() -> np.ndarray:
    """How often each step occurs in random strings, one for each alphabet, drawn alike every time."""
    pick = np.random.default_rng(0)
    strings = ("".join(pick.choice(list(alphabet), SAMPLE_LENGTH)) for alphabet in ALPHABETS)
    return sum(np.bincount(_steps(string), minlength=_STATES * _STATES) for string in strings)


def identifier_steps(ordinary: np.ndarray) -> np.ndarray:
    """How often each step would occur if the corpus's words were joined to identifiers.

    ``ordinary`` counts its steps; those from and to state 0 begin and end words."""
    of = {letter: int(_NUMBER[ord(letter)]) for letter in _UPPER + _LOWER + _DIGITS + "_-./="}
    lower, upper, digits = ([of[c] for c in letters] for letters in (_LOWER, _UPPER, _DIGITS))
    starts, ends, inside = ordinary[0, lower], ordinary[lower, 0], ordinary[np.ix_(lower, lower)]
    n = max(ends.sum(), 1.0)
    steps = np.zeros_like(ordinary)
    for sign in (of[c] for c in "_-./"):
        for letters in (lower, upper):
            steps[letters, sign] += ends
            steps[sign, letters] += starts
        steps[sign, digits] += n / 50
        steps[digits, sign] += n / 50
    for sign in (of[c] for c in "_-./="):
        steps[sign, sign] += n / 5  # ruled lines
    steps[np.ix_(lower, upper)] += np.outer(ends, starts) / n
    steps[np.ix_(upper, lower)] += inside * (starts / np.maximum(inside.sum(axis=1), 1))[:, None]
    steps[np.ix_(upper, upper)] += inside
    for letters in (lower, upper):
        steps[np.ix_(letters, digits)] += ends[:, None] / 500
        steps[np.ix_(digits, letters)] += starts / 500
    steps[np.ix_(digits, digits)] += n / 100
    return steps


def learn(docs: DataFrame) -> np.ndarray:
    """The log-likelihood ratio of every step between two characters.

    The driver gets a table of fixed size.
    """
    texts = docs.where("text is not null").select("text")
    sums = texts.mapInArrow(_count_steps, "step long, secret long, ordinary long").groupBy("step").agg(F.sum("secret"), F.sum("ordinary")).collect()
    counts = np.zeros((2, _STATES, _STATES))
    for step, secret, ordinary in sums:
        counts[:, step // _STATES, step % _STATES] = secret, ordinary
    if not counts.any():
        return np.zeros(_STATES * _STATES)
    counts += sample_steps().reshape(_STATES, _STATES), identifier_steps(counts[1])
    # steps into and out of a run say where it stands, not what it is
    counts[:, 0, :] = counts[:, :, 0] = 0
    likely = (counts + 0.5) / (counts + 0.5).sum(axis=2, keepdims=True)
    ratio = np.log(likely[0] / likely[1])
    ratio[0, :] = ratio[:, 0] = 0
    return ratio.ravel()


def random_strings(text: str, ratio: np.ndarray) -> list[tuple[int, int]]:
    """Whole runs of key characters that look random."""
    steps = _steps(text)
    inside = np.r_[False, steps % _STATES > 0]
    edges = np.flatnonzero(np.diff(inside.astype(np.int8)))
    starts, ends = edges[0::2], edges[1::2]
    long = ends - starts >= LEAST_LENGTH
    starts, ends = starts[long], ends[long]
    sums = np.r_[0, np.cumsum(ratio[steps])]
    evidence = sums[ends] - sums[starts]
    strong = (evidence >= LEAST_RATIO) & (evidence >= LEAST_MEAN_RATIO * (ends - starts))
    return list(zip(starts[strong].tolist(), ends[strong].tolist(), strict=True))


def find_secrets(docs: DataFrame, ratio: np.ndarray) -> DataFrame:
    """``doc_id`` and the ``spans`` of secrets, by start and kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, found = [], []
            for doc_id, text in rows_of(batch, "doc_id", "text"):
                known = [(start, kind, end) for start, kind, end, _ in known_forms(text)]
                more = [(a, 3, b) for a, b in random_strings(text, ratio) if not any(start < b and a < end for start, _, end in known)]
                ids.append(doc_id)
                found.append([{"kind": KINDS[kind], "start": start, "end": end} for start, kind, end in sorted(known + more)])
            yield record_batch(_FOUND, [ids, found])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, _FOUND_TYPE)


def secret_report(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds secrets."""
    docs = read(spark, root, "documents")
    found = find_secrets(docs, learn(docs))

    def of(kind: str):
        return F.size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    known = F.filter("spans", lambda span: span["kind"] != "random")
    return found.select("doc_id", *(of(kind) for kind in KINDS[:3]), F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), of("random"))
