"""Fingerprints that stay alike when a text is edited: context-triggered piecewise hashing.

A rolling hash over the last few bytes decides where a text is cut, so an edit moves only the cuts near it.
Each piece is hashed to two characters.  The cuts of a coarser level are among those of a finer one; a text
takes the finest level with at most 64 pieces and also states its pieces at the next level, so that texts up
to twice as long can still be compared.  A fingerprint reads `level:pieces:pieces of the next level`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import quoted, with_fields

#: Bytes that decide on a cut; a piece is hashed with at least as many.
CONTEXT = 7
#: Longest piece, as a multiple of the usual length at a level; repetitive texts would have no cuts otherwise.
LONGEST = 4
#: One machine word of the edit distance.
MOST_PIECES = 64
_ALL = np.uint64(2**64 - 1)
_DIGITS = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)


def _signatures(pieces: np.ndarray, of: np.ndarray, n_docs: int) -> pa.Array:
    """Two characters for each piece, joined for each text; the pieces are in order."""
    code = (pieces >> np.uint64(52)).astype(np.int64)
    chars = np.stack([_DIGITS[code >> 6], _DIGITS[code & 63]], axis=1).tobytes()
    ends = np.concatenate([[0], 2 * np.cumsum(np.bincount(of, minlength=n_docs))]).astype(np.int32)
    return pa.StringArray.from_buffers(n_docs, pa.py_buffer(ends), pa.py_buffer(chars))


def fingerprints(texts: pa.Array) -> pa.Array:
    """The fingerprint of each text; null counts as empty."""
    out = []
    for s in T.slices(texts):
        codes = T.mix(np.arange(1, 257, dtype=np.uint64))[s.data]
        codes *= T.powers(len(codes))
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes, dtype=np.uint64)])
        unshift = T.powers(len(codes), inverse=True)
        lengths = np.diff(s.starts) - 1  # without the newline that ends each text

        # context[i]: hash of the last bytes up to i, fewer at the start of a text
        context = np.empty_like(codes)
        context[CONTEXT - 1:] = (total[CONTEXT:] - total[:-CONTEXT]) * unshift[:max(len(codes) - CONTEXT + 1, 0)]
        doc, k = np.nonzero(np.arange(CONTEXT - 1) < lengths[:, None])
        start = s.starts[doc]
        context[start + k] = (total[start + k + 1] - total[start]) * unshift[start]

        # a place is a cut at a level if so many leading bits of its context are 0; finer levels have too many cuts
        level = np.maximum(np.frexp(lengths)[1] - 9, 0).astype(np.uint64)
        limit = np.repeat(_ALL >> level, lengths + 1)
        limit[s.starts[1:] - 1], context[s.starts[1:] - 1] = 0, 1
        at = np.flatnonzero(context <= limit)
        context, doc = context[at], np.searchsorted(s.starts, at, side="right") - 1
        tail = np.flatnonzero(lengths)  # what follows the last cut is a piece too

        def pieces(level: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Text, begin and end of all pieces at the level of each text; long ones are cut at equal distances."""
            cuts = np.flatnonzero(context <= (_ALL >> level)[doc])
            new = (np.diff(context[cuts], prepend=0) != 0) | (np.diff(doc[cuts], prepend=-1) != 0)  # the same few words over and over are cut by length only
            end = np.unique(np.concatenate([at[cuts[new]] + 1, s.starts[tail] + lengths[tail]]))
            of = np.searchsorted(s.starts, end, side="left") - 1
            begin = np.maximum(np.concatenate([[0], end[:-1]])[:len(end)], s.starts[of])
            most = LONGEST << level.astype(np.int64)[of]
            n = (end - begin - 1) // most + 1
            most, end, of = np.repeat(most, n), np.repeat(end, n), np.repeat(of, n)
            begin = np.repeat(begin, n) + most * (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n))
            return of, begin, np.minimum(end, begin + most)

        while True:
            many = np.bincount(pieces(level)[0], minlength=s.n_docs) > MOST_PIECES
            if not many.any():
                break
            level += many.astype(np.uint64)
        parts = []
        for coarser in (0, 1):
            of, begin, end = pieces(level + np.uint64(coarser))
            begin = np.maximum(np.minimum(begin, end - CONTEXT), s.starts[of])
            parts.append(_signatures(T.mix((total[end] - total[begin]) * unshift[begin]), of, s.n_docs))
        out.append(pc.binary_join_element_wise(pa.array(level).cast(pa.string()), *parts, ":"))
    return pa.concat_arrays(out) if out else pa.array([], pa.string())


def _pieces(signatures: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The pieces of each signature as numbers, filled up to 64, and how many there are."""
    n = pc.binary_length(signatures).to_numpy(zero_copy_only=False).astype(np.int64) // 2
    flat = np.frombuffer("".join(signatures.to_pylist()).encode(), np.uint16)
    out = np.zeros((len(n), MOST_PIECES), np.uint16)
    out[np.arange(MOST_PIECES) < n[:, None]] = flat
    return out, n


def edit_distances(a: np.ndarray, n_a: np.ndarray, b: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Levenshtein distance of each pair of rows, of which the first n_a and n_b items count.

    Bit i of a word stands for item i of a row of `a`; all pairs take one step for each item of `b`.
    """
    one = np.uint64(1)
    up, down = np.full(len(a), ~np.uint64(0)), np.zeros(len(a), np.uint64)
    last = one << np.maximum(n_a - 1, 0).astype(np.uint64)
    distance = n_a.copy()
    inside = np.arange(a.shape[1]) < n_a[:, None]
    for j in range(int(n_b.max(initial=0))):
        same = np.packbits((a == b[:, j, None]) & inside, axis=1, bitorder="little").view(np.uint64)[:, 0]
        level = (((same & up) + up) ^ up) | same | down
        more, less = down | ~(level | up), up & level
        going = j < n_b
        distance += going * ((more & last != 0).astype(np.int64) - (less & last != 0))
        more, less = (more << one) | one, less << one
        up, down = less | ~((same | down) | more), more & (same | down)
    return np.where(n_a == 0, n_b, distance)


def likenesses(a: pa.Array, b: pa.Array) -> np.ndarray:
    """1 less the share of pieces to edit between each two fingerprints; 0 if their levels lie too far apart."""
    out = np.zeros(len(a))
    for at in range(0, len(a), 1024):
        x, y = (pc.split_pattern(pc.fill_null(c.slice(at, 1024), "0::"), ":").flatten() for c in (a, b))
        (x_level, *x_parts), (y_level, *y_parts) = (
            [c.take(pa.array(np.arange(k, len(c), 3))) for k in range(3)] for c in (x, y))
        apart = x_level.cast(pa.int64()).to_numpy() - y_level.cast(pa.int64()).to_numpy()
        for gap, i, j in ((0, 0, 0), (1, 0, 1), (-1, 1, 0)):  # the finer text is read at the coarser one's level
            here = np.flatnonzero(apart == gap)
            (p, n), (q, m) = _pieces(x_parts[i].take(pa.array(here))), _pieces(y_parts[j].take(pa.array(here)))
            out[at + here] = 1 - edit_distances(p, n, q, m) / np.maximum(np.maximum(n, m), 1)
    return out


def with_fingerprints(docs: DataFrame, text: str = "text", fingerprint: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column, in place of a column that has its name.

    Equal texts have equal fingerprints.  Null counts as empty, whose fingerprint is `0::`.  Whole texts are
    read, whatever their length.
    """
    @F.arrow_udf("string")
    def fingerprint_of(texts: pa.Array) -> pa.Array:
        return fingerprints(texts)

    return with_fields(docs, F.struct(fingerprint_of(F.col(quoted(text))).alias(fingerprint)), [fingerprint])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; null counts as the fingerprint of an empty text."""
    @F.arrow_udf("double")
    def alike(x: pa.Array, y: pa.Array) -> pa.Array:
        return pa.array(likenesses(x, y))

    return alike(a, b)
