"""Language identification by cross-parsing entropy.

For each language a suffix automaton holds all substrings of a bounded sample of labelled text.  A
new text is cut, from left to right, into the longest phrases that occur in the sample; the fewer
phrases, weighted by the bits that name a place in the sample, the closer the language.  Texts are
parsed in blocks of BLOCK bytes side by side, so that one array operation moves thousands of blocks
one byte on; a phrase ends with its block.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import quoted, with_fields

#: Bytes of sample text that each language is learned from, taken from passages of PASSAGE characters.
SAMPLE_BYTES = 30_000
PASSAGE = 1_000
BLOCK = 512
UNKNOWN = "und"

_KEPT = np.array([b if chr(b).isalpha() or b > 127 else 32 for b in range(256)], dtype=np.uint8)


@dataclass
class LanguageModel:
    """All languages' automata in one table.

    The entry at state + letter is twice the next state, plus one if the letter starts a phrase.
    """

    languages: list[str]
    letters: np.ndarray  # of each byte
    table: np.ndarray
    roots: np.ndarray
    bits: np.ndarray  # to name a place in each language's sample


def letters_only(s: T.Slice) -> tuple[np.ndarray, np.ndarray]:
    """A slice's lower-case texts with one space for any run of other characters than letters, and where each starts."""
    data = _KEPT[s.data]
    keep = data != 32
    keep[1:] |= keep[:-1]
    if len(keep):
        keep[0] = data[0] != 32
    at = np.concatenate([[0], np.cumsum(keep)])
    return data[keep], at[s.starts]


def automaton(sample: bytes) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of a text; state 0 is the root."""
    moves: list[dict[int, int]] = [{}]
    link, length = [-1], [0]
    last = 0
    for c in sample:
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p >= 0:
            q = moves[p][c]
            if length[q] > length[p] + 1:
                copy = len(moves)
                moves.append(dict(moves[q]))
                length.append(length[p] + 1)
                link.append(link[q])
                link[q] = copy
                while p >= 0 and moves[p].get(c) == q:
                    moves[p][c] = copy
                    p = link[p]
                q = copy
            link[new] = q
        last = new
    return moves


def build_model(samples: dict[str, str], sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Learn one automaton for each language from its sample text, cut to the given size.

    Without a sample that holds a letter, the model knows no language.
    """
    cleaned = {}
    for language, sample in sorted(samples.items()):
        parts = [letters_only(s)[0] for s in T.slices(pc.utf8_lower(pa.array([sample])))]
        if cut := b"".join(p.tobytes() for p in parts)[:sample_bytes].strip():
            cleaned[language] = cut
    if not cleaned:
        return LanguageModel([], *[np.empty(0, np.int32)] * 4)
    known = sorted(set(b"".join(cleaned.values())))
    letters = np.zeros(256, dtype=np.int32)  # 0: in no sample
    letters[known] = np.arange(1, len(known) + 1)
    width = len(known) + 1
    tables, roots, base = [], [], 0
    for sample in cleaned.values():
        moves = automaton(sample)
        state = np.repeat(np.arange(len(moves)), [len(m) for m in moves])
        letter = letters[np.fromiter((c for m in moves for c in m), np.int64)]
        to = np.fromiter((t for m in moves for t in m.values()), np.int64)
        table = np.full((len(moves), width), -1, dtype=np.int64)
        table[state, letter] = to
        starts = table < 0  # no phrase goes on with this letter, so it starts the next one
        starts[0] = True
        restart = np.where(table[0] < 0, 0, table[0])  # an unknown letter is a phrase of its own
        tables.append(((np.where(table < 0, restart, table) * width + base) * 2 + starts).astype(np.int32).ravel())
        roots.append(base)
        base += len(moves) * width
    if base >= 1 << 30:
        raise ValueError("the samples are too large for one table: lower sample_bytes")
    return LanguageModel(list(cleaned), letters, np.concatenate(tables), np.array(roots, np.int32),
                         np.array([math.log2(len(s) + 1) for s in cleaned.values()]))


def phrases(data: np.ndarray, starts: np.ndarray, model: LanguageModel) -> np.ndarray:
    """Phrases of each text (a row) in each language (a column)."""
    letters = model.letters[data]
    blocks = -(-np.diff(starts) // BLOCK)
    doc = np.repeat(np.arange(len(blocks)), blocks)
    within = np.arange(len(doc)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    at = starts[doc] + within * BLOCK
    size = np.minimum(starts[doc + 1] - at, BLOCK)
    order = np.argsort(-size, kind="stable")
    at, size, doc = at[order], size[order], doc[order]
    active = np.searchsorted(-size, -np.arange(BLOCK), side="left")  # blocks longer than each step
    state = np.repeat(model.roots[:, None], len(at), axis=1)
    count = np.zeros(state.shape, dtype=np.int32)
    for step in range(int(size[0]) if len(size) else 0):
        k = active[step]
        moved = model.table[state[:, :k] + letters[at[:k] + step]]
        count[:, :k] += moved & 1
        state[:, :k] = moved >> 1
    return np.stack([np.bincount(doc, c, minlength=len(blocks)) for c in count], axis=1)


def classify(texts: pa.Array, model: LanguageModel) -> pa.StructArray:
    """Language and score of each text: the score is how far the runner-up lies behind."""
    names, scores = [], []
    for s in T.slices(pc.utf8_lower(texts), 4 * T.SLICE_BYTES):
        data, starts = letters_only(s)
        cost = phrases(data, starts, model) * model.bits
        best = np.argmin(cost, axis=1)
        low = np.sort(cost, axis=1)
        lead = 1 - low[:, 0] / np.maximum(low[:, 1], 1e-9) if low.shape[1] > 1 else np.ones(len(low))
        empty = np.diff(starts) == 0
        names.append(np.where(empty, UNKNOWN, np.array(model.languages, dtype=object)[best]))
        scores.append(np.where(empty, 0.0, np.clip(lead, 0, 1)))
    return pa.StructArray.from_arrays([pa.array(np.concatenate(names) if names else [], pa.string()),
                                       pa.array(np.concatenate(scores) if scores else [], pa.float64())], names=["lang_pred", "score"])


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang", sample_bytes: int = SAMPLE_BYTES) -> LanguageModel:
    """Learn every language of a labelled frame from a bounded sample of its passages.

    The sample is drawn by hash, about three times what is used; copies of a text count once, and rows
    without text or label are left out.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(lang).alias("lang")).where("text is not null and lang is not null")
    key = F.xxhash64("text")
    begin = (F.lit(1) + F.pmod(key, F.greatest(F.length("text") - PASSAGE, F.lit(1)))).cast("int")
    rows = rows.select("lang", key.alias("key"), F.length("text").alias("size"), F.substring("text", begin, F.lit(PASSAGE)).alias("passage"))
    sizes = rows.groupBy("lang", "key").agg(F.least(F.min("size"), F.lit(PASSAGE)).alias("size"))
    totals = {r.lang: r.size for r in sizes.groupBy("lang").agg(F.sum("size").alias("size")).collect() if r.size}
    if not totals:
        return build_model({}, sample_bytes)
    share = F.create_map(*[F.lit(x) for name, n in totals.items() for x in (name, min(1.0, 3 * sample_bytes / n))])
    drawn = (rows.where(F.pmod("key", F.lit(1_000_003)) <= share[F.col("lang")] * 1_000_003)
             .groupBy("lang", "key").agg(F.min("passage").alias("passage")))
    samples: dict[str, dict[int, str]] = {}
    for r in drawn.collect():
        samples.setdefault(r.lang, {})[r.key] = r.passage
    return build_model({k: " ".join(v[key] for key in sorted(v)) for k, v in samples.items()}, sample_bytes)


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `lang_pred` and `score` (0 to 1) to every row of a frame.

    Texts that are null or hold no letter get 'und' and 0, and so do all texts if the model knows no language.
    On a tie the language first in order wins.  A result column replaces an input column of the same name.
    """
    if not model.languages:
        return with_fields(docs, F.struct(F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score")), ["lang_pred", "score"])
    shared = docs.sparkSession.sparkContext.broadcast(model)  # its size is bounded by the samples'

    @F.arrow_udf("lang_pred string, score double")
    def predicted(texts: pa.Array) -> pa.Array:
        return classify(texts, shared.value)

    # only Unicode letters count: other bytes beyond ASCII, such as those of symbols, are no text to judge
    lettered = F.when(F.col(text).rlike(r"\p{L}"), F.col(text))
    return with_fields(docs, predicted(lettered), ["lang_pred", "score"])


def with_known_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """The rows whose text has a language, with their own columns unchanged.

    If the model knows no language, these are the rows whose text holds a letter.
    """
    if not model.languages:
        return docs.where(F.col(quoted(text)).rlike(r"\p{L}"))
    numbered = docs.select(F.struct("*").alias("row"), F.col(text).alias("text"))
    return predict_language(numbered, model).where(F.col("lang_pred") != UNKNOWN).select("row.*")


def held_out(doc_id: str = "doc_id"):
    """The fifth of the documents that no model learns from; those without an id belong to it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def language_of_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned from the labels of those that are not held out."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    model = learn_languages(docs.where(~held_out()))
    return predict_language(docs.select("doc_id", "text", held_out().alias("held_out")), model).select("doc_id", "held_out", "lang_pred", "score")
