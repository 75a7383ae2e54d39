"""Quality rules that measure how much of a text repeats itself.

Rolling hashes find the n-word windows and the lines that a text has had before; the measure is
the share of the words' characters that such repeats cover (a first occurrence isn't one).  A text
that repeats more than the limits allow is not kept.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import with_fields

#: Largest share of characters in repeats of n-word windows, by n; short windows repeat by chance.
WINDOW_LIMITS = {3: 0.30, 5: 0.15, 8: 0.15, 10: 0.15}
LINE_LIMIT = 0.20
#: Most symbols (of #*$%&|<>) a word.
SYMBOL_LIMIT = 0.10
BASE_WINDOW = 8

FIELDS = {
    "n_words": "long", "word_chars": "long", "n_symbols": "long", "n_dup_lines": "long", "n_repeat_words": "long",
    "repeated_share": "double", "repeated_line_share": "double", "base_failed": "boolean", "kept": "boolean",
}
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def _per_doc(flags: np.ndarray, starts: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[starts[1:]] - total[starts[:-1]]


def _line_repeats(s: T.Slice, w: T.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line with a word that equals an earlier line of its text; its text."""
    ends = np.flatnonzero(s.data == 10)
    starts = np.concatenate([[0], ends[:-1] + 1])
    has_word = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[has_word], ends[has_word]
    if not len(starts):
        return starts, ends, starts
    codes = T.mix(np.arange(1, 257, dtype=np.uint64))[s.data]
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(codes * T.powers(len(codes)), dtype=np.uint64)])
    doc = np.searchsorted(s.starts, starts, side="right") - 1
    key = T.mix((total[ends] - total[starts]) * T.powers(len(codes), inverse=True)[starts]) ^ T.mix(doc.astype(np.uint64))
    _, later = T.repeated(key)
    return starts[later], ends[later], doc[later]


def measure(texts: pa.Array, window_limits: Mapping[int, float], line_limit: float, symbol_limit: float) -> pa.StructArray:
    """The measures of each text, in order."""
    parts: dict[str, list[np.ndarray]] = {f: [] for f in FIELDS}
    for s in T.slices(texts):
        w = T.words(s, T.SPACED)
        n, doc = w.counts, w.doc
        lead = (s.data & 0xC0) != 0x80
        char = lead & (T.SPACED[s.data] != 0)
        chars = np.add.reduceat(char, w.start, dtype=np.int64) if len(w.start) else np.empty(0, np.int64)
        word_chars = _per_doc(char, s.starts)
        share = np.zeros(s.n_docs)
        over = np.zeros(s.n_docs, dtype=bool)
        n_repeat = np.zeros(s.n_docs, dtype=np.int64)
        salt = T.mix(doc.astype(np.uint64) + np.uint64(1))
        for size in sorted({*window_limits, BASE_WINDOW}):
            place, h = T.whole_windows(w, size)
            found, later = T.repeated(h ^ salt[place])
            if size == BASE_WINDOW:
                n_repeat = np.bincount(doc[T.covered(place[found], size, len(w.hash))], minlength=s.n_docs)
            if size in window_limits:
                hit = T.covered(place[later], size, len(w.hash))
                part = np.bincount(doc[hit], chars[hit], minlength=s.n_docs) / np.maximum(word_chars, 1)
                share = np.maximum(share, part)
                over |= part > window_limits[size]
        start, end, of = _line_repeats(s, w)
        total = np.concatenate([[0], np.cumsum(char, dtype=np.int64)])
        line_share = np.bincount(of, total[end] - total[start], minlength=s.n_docs) / np.maximum(word_chars, 1)
        symbols = _per_doc(_SYMBOL[s.data], s.starts)
        base = (n < 20) | (100 * n_repeat > 30 * n)
        kept = ~(base | over | (line_share > line_limit) | (symbols > symbol_limit * n))
        for f, v in zip(FIELDS, (n, word_chars, symbols, np.bincount(of, minlength=s.n_docs), n_repeat, share, line_share, base, kept)):
            parts[f].append(v)
    kinds = {"long": pa.int64(), "double": pa.float64(), "boolean": pa.bool_()}
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(parts[f]) if parts[f] else [], kinds[k]) for f, k in FIELDS.items()], names=list(FIELDS))


def repetition_rules(docs: DataFrame, text: str = "text", window_limits: Mapping[int, float] = WINDOW_LIMITS,
                     line_limit: float = LINE_LIMIT, symbol_limit: float = SYMBOL_LIMIT) -> DataFrame:
    """Add the repetition measures of a text column and whether the text is kept.

    Null and empty texts have no words and fail.  Rows are judged one by one, so repeated rows get
    equal results.  A result column replaces an input column of the same name.
    """
    limits = dict(window_limits)

    @F.arrow_udf(", ".join(f"{f} {k}" for f, k in FIELDS.items()))
    def measured(texts: pa.Array) -> pa.Array:
        return measure(texts, limits, line_limit, symbol_limit)

    return with_fields(docs, measured(F.col(text)), list(FIELDS))


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Repetition measures and verdict for every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return repetition_rules(docs).select("doc_id", *FIELDS)
