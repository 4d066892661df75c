"""Words and shingles of many texts at once, as numpy arrays.

Arrow hands a task its texts as one buffer of UTF-8 bytes. Separators are
ASCII, so words can be found, lower-cased and hashed on the bytes of a whole
block of documents with a few array operations instead of a Python loop.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
SEPARATORS = b" \t\n\v\f\r"

BLOCK_BYTES = 1 << 20
#: Ranges from this length on get a cryptographic hash: sums modulo 2**64 can be equal for long patterned bytes.
LONG_BYTES = 512
SHINGLE_WORDS = 5

IS_SEPARATOR = np.zeros(256, bool)
IS_SEPARATOR[list(SEPARATORS)] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


class TextBlock(NamedTuple):
    """A run of documents: their bytes, and where each one starts and the last ends."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    @property
    def count(self) -> int:
        return len(self.bounds) - 1


class Words(NamedTuple):
    """Words of a block: byte range, 64-bit hash, and each document's range of words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into runs of whole documents of about ``max_bytes``.

    NULL counts as empty text. A longer document makes a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + max_bytes, "right")) - 1)
        stop = min(stop, len(texts))
        yield TextBlock(at, data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at])
        at = stop


@lru_cache(maxsize=2)
def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte ranges ``[start, end)``; equal bytes hash equally wherever they lie."""
    size = max(BLOCK_BYTES, 1 << max(len(data) - 1, 0).bit_length())
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * _powers(_BASE, size)[: len(data)], out=sums[1:])
    out = mix((sums[end] - sums[start]) * _powers(_BASE_INVERSE, size)[np.minimum(start, size - 1)] + (end - start).astype(np.uint64))
    for k in np.flatnonzero(end - start >= LONG_BYTES):
        out[k] = int.from_bytes(blake2b(data[start[k] : end[k]], digest_size=8).digest())
    return out


def words(block: TextBlock, *, lower: bool = False) -> Words:
    """Words of every document: maximal runs of bytes other than ``SEPARATORS``.

    ``lower`` compares A-Z as a-z. A word never reaches into the next document.
    """
    data = _LOWER[block.data] if lower else block.data
    inside = ~IS_SEPARATOR[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[block.bounds] = True
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    start = np.flatnonzero(inside & (~before | edge[:-1]))
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(start, end, range_hashes(data, start, end), np.searchsorted(start, block.bounds))


def shingles(found: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each document's range of them.

    A document of fewer words has its whole sequence as its only shingle; one
    without words has none.
    """
    n = np.diff(found.bounds)
    per_doc = np.where(n >= size, n - size + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(per_doc)])
    first = np.repeat(found.bounds[:-1] - bounds[:-1], per_doc) + np.arange(bounds[-1])
    length = np.repeat(np.minimum(n, size), per_doc)
    out = length.astype(np.uint64)
    hashes = np.concatenate([found.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        out = np.where(k < length, (out ^ hashes[first + k]) * _STEP + np.uint64(k + 1), out)
        out ^= out >> np.uint64(32)
    return mix(out), bounds
