"""Words, shingles and their 64-bit hashes for whole Arrow columns of text.

A word is a maximal run of bytes other than space, tab, newline, vertical tab,
form feed and carriage return; A-Z compare as a-z.  All work is done on the
UTF-8 bytes of many texts at once: the hash of every word in a block comes
from one running sum, so no Python code runs per word.

Hashes have 64 bits.  Two different words among ``n`` distinct ones share a
hash with probability about ``n**2 / 2**65`` (0.03 for a billion words).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled at once; one longer text makes a block of its own.  A block needs about
#: forty times its size in memory, in every Python worker.
BLOCK_BYTES = 500_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2 ** 64))
_IS_WORD = np.ones(256, dtype=bool)
_IS_WORD[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = False
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray, seed: int = 0) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = x + np.uint64((0x9E3779B97F4A7C15 * (seed + 1)) % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


#: A random 64-bit value per byte, equal for a letter's two cases.
_BYTE_VALUE = mix(np.arange(256, dtype=np.uint64), seed=7)
_BYTE_VALUE[65:91] = _BYTE_VALUE[97:123]


def _power(kind: str, n: int) -> np.ndarray:
    if len(_powers[kind]) >= n:
        return _powers[kind][:n]
    base = np.full(max(n, BLOCK_BYTES + 1), _BASE if kind == "up" else _BASE_INVERSE)
    base[0] = 1
    made = np.multiply.accumulate(base)
    if n <= BLOCK_BYTES + 1:  # those of one long text aren't kept
        _powers[kind] = made
    return made[:n]


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: first row, bytes, and each text's offsets into them.

    Null texts count as empty.
    """
    column = pc.fill_null(column, "").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        end = int(np.searchsorted(offsets, offsets[first] + BLOCK_BYTES, side="right")) - 1
        end = min(max(end, first + 1), len(column))
        yield first, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def hashed_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a block, and each text's offsets into those hashes."""
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    inside = _IS_WORD[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    edge[1:-1] |= inside[1:] != inside[:-1]
    edges = np.flatnonzero(edge)
    starts, ends = edges[:-1], edges[1:]
    is_word = inside[starts]
    starts, ends = starts[is_word], ends[is_word]
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUE[data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts])
    return hashes, np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Distinct, sorted hashes of each text's ``words``-word shingles, and their offsets.

    A text with fewer words is one shingle of all its words; a text without
    words has none.
    """
    hashes, at = hashed_words(data, offsets)
    counts = np.diff(at)
    made = np.maximum(counts - words + 1, np.minimum(counts, 1))
    to = np.concatenate([[0], np.cumsum(made)])
    first = np.repeat(at[:-1] - to[:-1], made) + np.arange(to[-1])
    left = np.repeat(at[1:], made) - first
    shingles = np.zeros(len(first), np.uint64)
    for k in range(words):
        there = left > k
        word = hashes[np.minimum(first + k, max(len(hashes) - 1, 0))] if len(hashes) else hashes
        shingles += np.where(there, mix(word, seed=k + 1), np.uint64(0))
    for a, b in zip(to[:-1], to[1:]):
        shingles[a:b].sort()
    new = np.ones(len(shingles), dtype=bool)
    new[1:] = shingles[1:] != shingles[:-1]
    new[to[:-1][made > 0]] = True
    kept = np.concatenate([[0], np.cumsum(new)])
    return shingles[new], kept[to]
