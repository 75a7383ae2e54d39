"""Find stretches of words that repeat with a fixed period, and collapse them to their first period.

A text's words are compressed in turns: first every run of one symbol, then pairs of neighbouring symbols,
until few symbols are left (recompression).  Equal stretches are compressed alike except near their ends, so
the levels of this grammar tell in a logarithmic number of steps how far two places of a text read the same.
A run with period q covers neighbouring multiples of q that begin with the same words; those are the
candidates, and the grammar extends each to the exact run.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import quoted, with_fields

#: A run has at least so many words and so many periods.
LEAST_WORDS, LEAST_PERIODS = 24, 3
#: Words that two neighbouring multiples of a run's period share at least.
_SHARED = 8
_GRID = 1 << 20  # candidates that are looked at together
FIELDS = {"runs": "array<struct<start:bigint,length:bigint,period:bigint>>", "collapsed": "string"}


class Grammar:
    """Levels of a recompressed sequence.  Its last item must occur once only."""

    def __init__(self, items: np.ndarray):
        _, symbols = np.unique(items, return_inverse=True)
        self.symbols, self.firsts, self.parents, self.left = [symbols], [], [], []
        while len(symbols) > 32 or len(self.firsts) % 2:
            n = len(symbols)
            if len(self.firsts) % 2 == 0:  # runs of one symbol
                first = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]]))
                size = np.diff(np.concatenate([first, [n]]))
                left = np.repeat(first + size, size) - np.arange(n)
                other = size
            else:  # pairs whose first symbol is of one kind and whose second is of the other
                kind = T.mix(symbols.astype(np.uint64) + np.uint64(len(self.firsts) << 40)) & np.uint64(1) == 0
                paired = np.concatenate([[False], kind[:-1] & ~kind[1:]])
                first = np.flatnonzero(~paired)
                left = np.ones(n, np.int64)
                second = np.minimum(first + 1, n - 1)
                other = np.where((first + 1 < n) & paired[second], symbols[second] + 1, 0)
            parent = np.zeros(n, np.int64)
            parent[first[1:]] = 1
            self.firsts.append(first)
            self.parents.append(np.cumsum(parent))
            self.left.append(left)
            _, symbols = np.unique(symbols[first] * (n + 2) + other, return_inverse=True)
            self.symbols.append(symbols)
        self.left.append(np.ones(len(symbols), np.int64))

    def _step(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many symbols to go on at both places."""
        left = self.left[level]
        return np.where(self.symbols[level][a] == self.symbols[level][b], np.minimum(left[a], left[b]), 0)

    def extension(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items read the same from the places a and b on; a and b differ."""
        begin, a, b = a, a.copy(), b.copy()
        top = np.full(len(a), len(self.firsts))
        rising = np.arange(len(a))
        for level, (first, parent) in enumerate(zip(self.firsts, self.parents)):
            for again in (True, False):
                up_a, up_b = parent[a[rising]], parent[b[rising]]
                level_with = (first[up_a] == a[rising]) & (first[up_b] == b[rising])
                if again:
                    off = rising[~level_with]
                    step = self._step(level, a[off], b[off])
                    a[off] += step
                    b[off] += step
            top[rising[~level_with]] = level  # the texts part within this symbol's neighbours
            rising = rising[level_with]
            a[rising], b[rising] = up_a[level_with], up_b[level_with]
        going = rising
        while len(going):
            step = self._step(len(self.firsts), a[going], b[going])
            a[going] += step
            b[going] += step
            going = going[step > 0]
        for level in range(len(self.firsts) - 1, -1, -1):
            here = np.flatnonzero(top > level)
            a[here], b[here] = self.firsts[level][a[here]], self.firsts[level][b[here]]
            step = self._step(level, a[here], b[here])
            a[here] += step
            b[here] += step
        return a - begin


def _grid(first: np.ndarray, counts: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For every text and every period from low to below high: first word, period, number of multiples to look at."""
    periods = np.clip(counts // LEAST_PERIODS + 1, low, high) - low
    period = np.arange(periods.sum()) - np.repeat(np.cumsum(periods) - periods, periods) + low
    size = np.repeat(counts, periods)
    return np.repeat(first, periods), period, np.maximum((size - _SHARED) // period, 0)


def find_runs(words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period.

    `words` are the hashed words of some texts, one after the other; text i begins at word first[i] and ends
    before first[i + 1].
    """
    counts = np.diff(first)
    doc = np.repeat(np.arange(len(counts)), counts)
    # a mark of its own stands before and after each text
    items = np.unique(words, return_inverse=True)[1] + len(first)
    items = np.insert(items, first, np.arange(len(first)))
    forward, backward = Grammar(items), Grammar(items[::-1])
    shared = T.windows(words, _SHARED)
    known_end, known_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    runs = [np.empty((3, 0), np.int64)]
    low, longest = 1, int(counts.max(initial=0)) // LEAST_PERIODS
    while low <= longest:
        high = 8 * low + (low == 1)  # up to 8, then in steps: longer periods skip what shorter ones explain
        begin, period, multiples = _grid(first[:-1], counts, low, high)
        ends = np.cumsum(multiples)
        at = 0
        while at < len(ends):
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + _GRID, side="right")))
            n = multiples[at:to]
            q = np.repeat(period[at:to], n)
            i = np.repeat(begin[at:to], n) + q * (np.arange(len(q)) - np.repeat(np.cumsum(n) - n, n))
            same = shared[i] == shared[i + q]
            if low == 1:  # neighbouring multiples that both fit lie in one run
                same[1:] &= ~(same[:-1] & (i[1:] == i[:-1] + q[1:]) & (q[1:] == q[:-1]))
            i, q = i[same], q[same]
            # a multiple of the period of a run that is known already gives the same run
            new = (i + q >= known_end[i]) | (q % known_period[i] != 0)
            i, q = i[new], q[new]
            if len(i):
                place = i + doc[i] + 1
                start = i - backward.extension(len(items) - place, len(items) - place - q)
                end = i + q + forward.extension(place, place + q)
                long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * q)
                found = np.stack([start[long], end[long], q[long]])
                order = np.lexsort(found[::-1])
                found = found[:, order]
                found = found[:, np.concatenate([[True], (np.diff(found[:2]) != 0).any(0)])[: found.shape[1]]]
                runs.append(found)
                for s, e, p in found.T:
                    known_end[s:e], known_period[s:e] = e, p
            at = to
        low = high
    start, end, period = np.concatenate(runs, axis=1)
    order = np.lexsort((period, end, start))
    start, end, period = start[order], end[order], period[order]
    smallest = np.concatenate([[True], (start[1:] != start[:-1]) | (end[1:] != end[:-1])])[: len(start)]
    start, end, period = start[smallest], end[smallest], period[smallest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def collapse(texts: pa.Array) -> pa.StructArray:
    """The runs of each text, and its words without those that repeat a run's first period."""
    starts, lengths, periods, sizes = [], [], [], []
    collapsed: list[bytes] = []
    for s in T.slices(texts):
        w = T.words(s, T.SPACED)
        place, h = T.whole_windows(w, _SHARED)
        again, _ = T.repeated(h ^ T.mix(w.doc[place].astype(np.uint64) + np.uint64(1)))
        suspects = np.unique(w.doc[place[again]])  # a text without repeated windows has no run
        mine = np.isin(w.doc, suspects)
        first = np.concatenate([[0], np.cumsum(w.counts[suspects])]).astype(np.int64)
        start, end, period = find_runs(w.hash[mine], first) if len(suspects) else (np.empty(0, np.int64),) * 3
        of = np.searchsorted(first, start, side="right") - 1
        repeats = np.zeros(first[-1] + 1, np.int64)
        np.add.at(repeats, start + period, 1)
        np.add.at(repeats, end, -1)
        drop = np.cumsum(repeats) > 0
        starts.append(start - first[of] if len(start) else start)
        lengths.append(end - start)
        periods.append(period)
        n_runs = np.zeros(s.n_docs, np.int64)
        if len(suspects):
            n_runs[suspects] = np.bincount(of, minlength=len(suspects))
        sizes.append(n_runs)
        where = dict(zip(suspects.tolist(), first.tolist()))
        raw = s.data.tobytes()
        for d in range(s.n_docs):
            found = raw[s.starts[d]:s.starts[d + 1]].split()  # at ASCII white space
            if n_runs[d]:
                gone = drop[where[d]:where[d] + len(found)]
                found = [x for x, g in zip(found, gone) if not g]
            collapsed.append(b" ".join(found))
    join = lambda parts: np.concatenate(parts) if parts else np.empty(0, np.int64)
    offsets = np.concatenate([[0], np.cumsum(join(sizes))]).astype(np.int32)
    run = pa.StructArray.from_arrays([pa.array(join(p).astype(np.int64)) for p in (starts, lengths, periods)], names=["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets), run), pa.array(collapsed, pa.binary()).cast(pa.string())], names=list(FIELDS))


def collapse_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add `runs` and `collapsed` for a text column; they replace columns of the same name.

    Words are what stands between ASCII white space, numbered from 0.  A run is a stretch of words with smallest
    period q that has at least 24 words and three periods, and that no neighbouring word extends.  `collapsed`
    holds the words, joined by one space, that no run repeats after its first period.  Null and empty texts have
    no words, no runs and an empty `collapsed`.  Rows are judged one by one, so repeated rows get equal results.
    """
    @F.arrow_udf(", ".join(f"{f} {k}" for f, k in FIELDS.items()))
    def collapsed(texts: pa.Array) -> pa.Array:
        return collapse(texts)

    return with_fields(docs, collapsed(F.col(quoted(text))), list(FIELDS))
