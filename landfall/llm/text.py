"""Vectorised word and window hashing over Arrow text batches.

Texts are handled as UTF-8 bytes in slices of whole documents, so memory follows the slice (or the
one longest text), not the batch.  Hashes are 64-bit polynomials: the hash of any byte range comes
from one running sum, and equal ranges have equal hashes wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_SPACE = frozenset(b" \t\n\v\f\r")


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, dtype=np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def powers(n: int, inverse: bool = False) -> np.ndarray:
    """The first n powers of the hash base modulo 2**64, or of its inverse."""
    size = 1 << max(20, int(n).bit_length())
    return _powers(pow(_BASE, -1, 1 << 64) if inverse else _BASE, size)[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any bits of them can serve as a key."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def byte_codes(separators: frozenset[int], lower: bool) -> np.ndarray:
    """A 64-bit code for each byte: 0 for separators; A-Z as a-z if lower."""
    codes = mix(np.arange(1, 257, dtype=np.uint64))
    if lower:
        codes[65:91] = codes[97:123]
    codes[list(separators)] = 0
    return codes


#: Words are runs of anything but white space.
SPACED = byte_codes(_SPACE, lower=False)
SPACED_LOWER = byte_codes(_SPACE, lower=True)
#: Words are runs of ASCII digits, ASCII letters and anything beyond ASCII.
ALNUM_LOWER = byte_codes(frozenset(b for b in range(128) if not chr(b).isalnum()), lower=True)


@dataclass
class Slice:
    """Whole documents, each followed by one newline, in one buffer."""

    first: int
    data: np.ndarray
    starts: np.ndarray  # of each document; one more for the end

    @property
    def n_docs(self) -> int:
        return len(self.starts) - 1


@dataclass
class Words:
    """The words of a slice: hash, byte range, and the number of the first word of each document."""

    hash: np.ndarray
    start: np.ndarray
    first: np.ndarray  # one more for the end

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)


def slices(texts: pa.Array, limit: int = SLICE_BYTES, most: int = 4095) -> Iterator[Slice]:
    """Cut a text column into slices of about `limit` bytes and `most` texts; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    lengths = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    ends = np.cumsum(lengths + 1)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = min(max(at + 1, int(np.searchsorted(ends, done + limit, side="right"))), at + most)
        part = pc.fill_null(texts.slice(at, to - at), "").cast(pa.large_string())
        joined = pc.binary_join_element_wise(part, pa.scalar("\n", pa.large_string()), pa.scalar("", pa.large_string()))
        data = np.frombuffer(joined.buffers()[2], dtype=np.uint8)
        starts = np.concatenate([[0], np.cumsum(lengths[at:to] + 1)])
        yield Slice(at, data[: starts[-1]], starts)
        at = to


def words(s: Slice, codes: np.ndarray) -> Words:
    """Find the words of a slice and hash each."""
    coded = codes[s.data]
    inside = np.empty(len(coded) + 1, dtype=bool)
    inside[0] = False
    np.not_equal(coded, 0, out=inside[1:])
    start = np.flatnonzero(inside[1:] & ~inside[:-1])
    if not len(start):
        return Words(np.empty(0, np.uint64), start, np.zeros(s.n_docs + 1, np.int64))
    coded *= powers(len(coded))
    h = mix(np.add.reduceat(coded, start) * powers(len(coded), inverse=True)[start])
    return Words(h, start, np.searchsorted(start, s.starts))


def windows(h: np.ndarray, n: int) -> np.ndarray:
    """Hash of every run of n consecutive hashes; empty if there are fewer."""
    if len(h) < n:
        return np.empty(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(h * powers(len(h)), dtype=np.uint64)])
    return mix((total[n:] - total[:-n]) * powers(len(h), inverse=True)[: len(h) - n + 1])


def whole_windows(w: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the n-word windows that lie inside one document."""
    h = windows(w.hash, n)
    left = np.repeat(w.first[1:], w.counts) - np.arange(len(w.hash))  # words from here to the document's end
    place = np.flatnonzero(left >= n)
    return place, h[place]


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur at least twice, and which of them occur earlier already."""
    order = np.argsort(keys, kind="stable")
    same = order[:-1], order[1:]
    same = [side[keys[order[1:]] == keys[order[:-1]]] for side in same]
    later = np.zeros(len(keys), dtype=bool)
    later[same[1]] = True
    found = later.copy()
    found[same[0]] = True
    return found, later


def covered(places: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which of `size` words lie in a run of n words that starts at one of the (distinct) places."""
    edge = np.zeros(size + 1, dtype=np.int8)
    edge[places] += 1
    edge[places + n] -= 1
    return np.cumsum(edge[:-1], dtype=np.int32) > 0
