"""A quality classifier that needs no labels.

Simple heuristics, which overlap and often disagree, vote on every text: good, bad or no opinion.  Expectation-maximisation over the
counts of all vote patterns estimates how accurate each heuristic is, and with that how likely each
pattern is to be good.  These likelihoods are the labels of a linear scorer over hashed byte trigrams and
hashed measures, which also judges texts on which the heuristics have no opinion.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import repetition
from landfall.llm import text as T
from landfall.llm.frames import with_fields

#: Different texts that the scorer is trained on, about.
TRAINING_ROWS = 4_000
BITS = 16
EPOCHS = 10
BATCH = 64
SAMPLED = "votes array<tinyint>, buckets binary, shares binary, named binary"
RATE = 0.5
KEEP_FROM = 0.5


def measures(s: T.Slice) -> np.ndarray:
    """What the heuristics look at: one row for each text."""
    texts = pa.array([s.data[a:b - 1].tobytes().decode() for a, b in zip(s.starts, s.starts[1:])], pa.string())
    m = repetition.measure(texts, {5: 1.0}, 1.0, 1e9)
    words, chars, symbols, share, again = (m.field(f).to_numpy(zero_copy_only=False).astype(float) for f in (
        "n_words", "word_chars", "n_symbols", "repeated_share", "n_repeat_words"))
    low = np.minimum(words, 1e18).clip(1)

    def count(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return (total[s.starts[1:]] - total[s.starts[:-1]]).astype(float)

    upper = count((s.data >= 65) & (s.data <= 90))
    stops = count(np.isin(s.data, list(b".?!")) & np.isin(np.append(s.data[1:], 10), list(b" \n")))
    marks = count(np.isin(s.data, list(string.punctuation.encode())))
    return np.stack([words, symbols / low, share, upper / np.maximum(chars, 1), chars / low, stops / low, marks / low, again / low], axis=1)


def votes(m: np.ndarray) -> np.ndarray:
    """-1 bad, 0 no opinion, 1 good, for each text and heuristic.

    Each heuristic looks at one measure and calls a text good in the range usual for prose and bad far outside it, so on
    most texts nearly all vote, and they contradict each other where a text has one defect.  Texts of few words get
    no good votes, as their measures say little.
    """
    words, symbols, share, upper, length, stops, marks, again = m.T
    good = [words >= 50, symbols < 0.02, share < 0.05, upper < 0.1, (length > 3.5) & (length < 8), (stops > 0.02) & (stops < 0.2),
            marks < 0.3, again < 0.05]
    bad = [words < 5, symbols > 0.1, share > 0.15, upper > 0.3, (length < 3) | (length > 10), ((stops == 0) & (words >= 50)) | (stops > 0.5),
           marks > 0.5, again > 0.3]
    return np.stack([(g & (words >= 20)).astype(np.int8) - b for g, b in zip(good, bad)], axis=1).astype(np.int8)


@dataclass
class VoteModel:
    """How often each heuristic that votes says good, for texts that are good and for those that are bad."""

    if_good: np.ndarray
    if_bad: np.ndarray
    share_good: float = 0.5
    accuracy: np.ndarray | None = None  # how often each heuristic is right when it votes

    def posterior(self, cast: np.ndarray) -> np.ndarray:
        """Likelihood that texts with these votes are good; without votes it is the share of good texts."""
        says_good, says_bad = np.log(self.if_good / self.if_bad), np.log((1 - self.if_good) / (1 - self.if_bad))
        odds = np.log(self.share_good / (1 - self.share_good)) + (cast > 0) @ says_good + (cast < 0) @ says_bad
        return 1 / (1 + np.exp(-np.clip(odds, -50, 50)))


def estimate_votes(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> VoteModel:
    """Expectation-maximisation over vote patterns and how often each occurs.

    A heuristic may err more often on bad texts than on good ones, as it sees one defect only; the first guess says so
    too, else the most common defect alone would pass for bad.  None is taken to say
    good more often for bad texts than for good ones.  Ten imagined votes for each kind of text steady those that vote rarely.
    """
    n = patterns.shape[1]
    model = VoteModel(np.full(n, 0.99), np.full(n, 0.5), 0.8)
    good, cast = patterns > 0, patterns != 0
    for _ in range(rounds):
        likely = model.posterior(patterns)
        of_good, of_bad = counts * likely, counts * (1 - likely)
        if_good = np.clip((of_good @ good + 9) / (of_good @ cast + 10), 0.001, 0.999)
        if_bad = np.clip((of_bad @ good + 4) / (of_bad @ cast + 10), 0.001, if_good)
        right = of_good @ good + of_bad @ (patterns < 0)
        model = VoteModel(if_good, if_bad, (of_good.sum() + 1) / (counts.sum() + 2), (right + 9) / (counts @ cast + 10))
    return model


def features(s: T.Slice, m: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashed trigram at each byte of a slice, and each text's hashed measures."""
    d = np.concatenate([s.data, np.full(2, 10, np.uint8)]).astype(np.uint32)
    code = (d[:-2] << np.uint32(16)) | (d[1:-1] << np.uint32(8)) | d[2:]
    grams = (code * np.uint32(2654435761)) >> np.uint32(32 - BITS)
    steps = np.stack([np.log2(m[:, 0] + 1), *[np.minimum(np.sqrt(m[:, k]) * 10, 40) for k in range(1, m.shape[1])]], axis=1).astype(np.uint64)
    named = T.mix(steps + np.uint64(1000) * np.arange(1, m.shape[1] + 1, dtype=np.uint64)) >> np.uint64(64 - BITS)
    return grams, named.astype(np.int64)


def _linear(weights: np.ndarray, grams: np.ndarray, named: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Mean weight of a text's trigrams, scaled, and the weights of its measures."""
    mean = np.add.reduceat(weights[grams], starts[:-1]) / np.diff(starts)
    return 10 * mean + weights[named].sum(axis=1) + weights[-1]


def sampled(texts: pa.Array) -> pa.Array:
    """What the scorer learns from: each text's votes, its trigrams' buckets with their shares, and its hashed measures."""
    rows = []
    for s in T.slices(texts):
        m = measures(s)
        grams, named = features(s, m)
        for i, cast in enumerate(votes(m)):
            buckets, times = np.unique(grams[s.starts[i]:s.starts[i + 1]], return_counts=True)
            rows.append({"votes": cast.tolist(), "buckets": buckets.astype(np.uint32).tobytes(),
                         "shares": (times / times.sum()).astype(np.float32).tobytes(), "named": named[i].tobytes()})
    return pa.array(rows, pa.struct([("votes", pa.list_(pa.int8())), *[(c, pa.binary()) for c in ("buckets", "shares", "named")]]))


def train(samples: list[tuple[bytes, bytes, bytes]], likely: np.ndarray) -> np.ndarray:
    """Fit the scorer's weights to soft labels by gradient steps over small batches of (buckets, shares, named)."""
    weights = np.zeros((1 << BITS) + 1)
    batches = []
    for at in range(0, len(samples), BATCH):
        part = samples[at:at + BATCH]
        doc = np.repeat(np.arange(len(part)), [len(b) // 4 for b, _, _ in part])
        buckets, shares = (np.frombuffer(b"".join(r[k] for r in part), kind) for k, kind in enumerate((np.uint32, np.float32)))
        batches.append((doc, buckets, shares, np.stack([np.frombuffer(r[2], np.int64) for r in part]), likely[at:at + BATCH]))
    for epoch in range(EPOCHS):
        for doc, buckets, shares, named, target in batches:
            score = 10 * np.bincount(doc, weights[buckets] * shares, minlength=len(target)) + weights[named].sum(axis=1) + weights[-1]
            error = (1 / (1 + np.exp(-np.clip(score, -50, 50))) - target) / len(target)
            step = np.bincount(buckets, 10 * error[doc] * shares, minlength=len(weights))
            step += np.bincount(named.ravel(), np.repeat(error, named.shape[1]), minlength=len(weights))
            step[-1] += error.sum()
            weights -= RATE * 4 / (1 + epoch / 4) * step
    return weights.astype(np.float32)


def score_quality(docs: DataFrame, text: str = "text", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add `weak_label` (what the heuristics make of a text), `quality` (0 to 1) and `kept`.

    All texts count for the heuristics' accuracies.  Null and empty texts get 0 and are not kept.  A
    result column replaces an input column of the same name.
    """
    @F.arrow_udf("array<tinyint>")
    def voted(texts: pa.Array) -> pa.Array:
        cast = [votes(measures(s)) for s in T.slices(texts)]
        return pa.array([row.tolist() for part in cast for row in part], pa.list_(pa.int8()))

    filled = docs.where(F.length(text) > 0).select(F.col(text).alias("text"))
    patterns = filled.groupBy(voted("text").alias("votes")).count().collect()  # at most three to the power of the heuristics
    if not patterns:
        nothing = F.struct(F.lit(0.0).alias("weak_label"), F.lit(0.0).alias("quality"), F.lit(False).alias("kept"))
        return with_fields(docs, nothing, ["weak_label", "quality", "kept"])
    counts = np.array([r["count"] for r in patterns], dtype=float)
    model = estimate_votes(np.array([r.votes for r in patterns], dtype=np.int8), counts)
    texts = filled.select(F.xxhash64("text")).distinct().count()  # copies change neither the rate nor the sample
    draw = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < training_rows / texts * 1_000_003
    sample = filled.where(draw).distinct().select(F.xxhash64("text").alias("at"), F.arrow_udf(sampled, SAMPLED)("text").alias("of"))
    sample = sorted(sample.select("at", "of.*").collect())  # features of a bounded number of texts, not the texts
    known = model.posterior(np.array([r.votes for r in sample], dtype=np.int8).reshape(len(sample), -1)) if sample else np.empty(0)
    shared = docs.sparkSession.sparkContext.broadcast((model, train([(bytes(r.buckets), bytes(r.shares), bytes(r.named)) for r in sample], known)))

    @F.arrow_udf("weak_label double, quality double, kept boolean")
    def scored(texts: pa.Array) -> pa.Array:
        model, weights = shared.value
        labels, scores = [np.empty(0)], [np.empty(0)]
        for s in T.slices(texts):
            m = measures(s)
            some = np.diff(s.starts) > 1
            labels.append(np.where(some, model.posterior(votes(m)), 0))
            scores.append(np.where(some, 1 / (1 + np.exp(-np.clip(_linear(weights, *features(s, m), s.starts), -50, 50))), 0))
        score = np.concatenate(scores)
        return pa.StructArray.from_arrays([pa.array(np.concatenate(labels)), pa.array(score), pa.array(score >= KEEP_FROM)], names=["weak_label", "quality", "kept"])

    return with_fields(docs, scored(F.col(text)), ["weak_label", "quality", "kept"])


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")).drop("text")
