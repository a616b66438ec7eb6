"""Hashing of words and word sequences with numpy, for use inside tasks.

Words are runs of bytes of the UTF-8 text, so that no text is decoded.  A word
gets a 64-bit hash; a sequence of words gets the chained hash of its words.
Python code per word is never run, except for words over 256 bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)
_LONG_WORD = 256
_GROUP_BYTES = 1 << 18

_bytes = np.arange(256)

#: Words of anything but ASCII white space.
BY_SPACE = ~np.isin(_bytes, [9, 10, 11, 12, 13, 32])
#: Words of lower-case ASCII letters, digits and all characters beyond ASCII.
ALPHANUMERIC = (_bytes >= 128) | ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122))

_LOW_BYTES = np.array([(1 << (8 * n)) - 1 for n in range(8)] + [2**64 - 1], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values whose bits all depend on all input bits."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_A
    x = (x ^ (x >> np.uint64(27))) * _MIX_B
    return x ^ (x >> np.uint64(31))


def word_bounds(data: bytes, alphabet: np.ndarray = BY_SPACE) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends, in bytes, of the maximal runs of the alphabet's bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = alphabet[np.frombuffer(data, dtype=np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[0::2], edges[1::2]


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 64-bit hash of each span of bytes."""
    # every position's next eight bytes as one number
    buffer = np.frombuffer(data + bytes(8), dtype=np.uint8)
    eights = np.ndarray(len(data) + 1, dtype="<u8", buffer=buffer, strides=(1,))
    lengths = ends - starts
    hashes = mix((eights[starts] & _LOW_BYTES[np.minimum(lengths, 8)]) ^ (lengths.astype(np.uint64) * _GOLDEN))
    left, offset = np.flatnonzero(lengths > 8), 8
    while len(left):
        if offset >= _LONG_WORD:
            for i in left:
                digest = hashlib.blake2b(data[starts[i] : ends[i]], digest_size=8).digest()
                hashes[i] = int.from_bytes(digest, "little")
            break
        rest = lengths[left] - offset
        chunk = eights[starts[left] + offset] & _LOW_BYTES[np.minimum(rest, 8)]
        hashes[left] = mix((hashes[left] ^ chunk) + _GOLDEN)
        offset += 8
        left = left[rest > 8]
    return hashes


def word_hashes(data: bytes, alphabet: np.ndarray = BY_SPACE) -> np.ndarray:
    return hash_spans(data, *word_bounds(data, alphabet))


def hash_texts(texts: Iterable[bytes], alphabet: np.ndarray = BY_SPACE) -> Iterator[np.ndarray]:
    """The word hashes of each text, worked out for many short texts at once."""
    group: list[bytes] = []
    size = 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size > _GROUP_BYTES:
            yield from _hash_group(group, alphabet)
            group, size = [], 0
    yield from _hash_group(group, alphabet)


def _hash_group(group: list[bytes], alphabet: np.ndarray) -> list[np.ndarray]:
    if not group:
        return []
    data = b"\n".join(group)
    starts, ends = word_bounds(data, alphabet)
    borders = np.cumsum([len(text) + 1 for text in group])[:-1]
    return np.split(hash_spans(data, starts, ends), np.searchsorted(starts, borders))


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words."""
    count = len(words) - length + 1
    if count < 1:
        return np.empty(0, dtype=np.uint64)
    chained = words[:count].copy()
    for step in range(1, length):
        chained *= _MIX_A
        chained ^= chained >> np.uint64(32)
        chained += words[step : step + count]
    return mix(chained)


def whole_hash(words: np.ndarray) -> np.ndarray:
    """The hash of a sequence as a whole, in an array of one element."""
    return sequence_hashes(words, max(len(words), 1))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values, by doubling."""
    least, covered = values, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least
