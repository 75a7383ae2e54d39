"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Every anchor is scored against all rows.  The rows are dealt over stripes; each stripe streams past a block
of anchors and passes on only the few rows that can still matter.  What remains is shuffled by anchor and
sorted by (anchor, descending score, id), so that one pass can open a window at each positive and fill it with
the negatives that follow.  No task holds more than a block of anchors and a batch of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.llm.frames import quoted

#: Anchors that a task holds at a time.
ANCHOR_BLOCK = 1 << 16
_TILE = 4096, 256  # anchors and rows that are multiplied at once
_LEAST, _MOST = np.iinfo(np.int64).min, np.iinfo(np.int64).max
_FOUND = "anchor_id long, id long, score long"
RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def _components(vectors: pa.Array, scale: int) -> np.ndarray:
    """One row of whole-numbered components for each vector; shorter ones end in zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    row = np.repeat(np.arange(len(lengths)), lengths)
    out[row, np.arange(len(row)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = np.floor(
        vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return out


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of all rows of a and b; exact, as no partial sum can exceed the product of the lengths."""
    width = min(a.shape[1], b.shape[1])
    longest = math.sqrt(float((a * a).sum(1).max(initial=0)) * float((b * b).sum(1).max(initial=0)))
    kind = np.float32 if longest < 1 << 24 else np.float64
    return a[:, :width].astype(kind) @ b[:, :width].astype(kind).T


class _Block:
    """A block of anchors and, for each of their score windows, the best rows seen so far."""

    def __init__(self, same_label: bool, k: int):
        self.same_label, self.k = same_label, k
        self.parts: list[tuple[np.ndarray, ...]] = []
        self.ids = np.empty(0, np.int64)

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, tops: np.ndarray, lows: np.ndarray) -> None:
        self.parts.append((ids, labels, vectors, tops, lows))

    @property
    def has_anchors(self) -> bool:
        return bool(self.parts) or len(self.ids) > 0

    def _start(self) -> None:
        width, windows = (max(p[i].shape[1] for p in self.parts) for i in (2, 3))
        fit = lambda m, n, fill: np.pad(m, ((0, 0), (0, n - m.shape[1])), constant_values=fill)
        self.ids, self.labels = (np.concatenate([p[i] for p in self.parts]) for i in (0, 1))
        self.vectors = np.concatenate([fit(p[2], width, 0) for p in self.parts])
        self.top = np.concatenate([fit(p[3], windows, _LEAST) for p in self.parts])
        self.below = np.concatenate([fit(p[4], windows, _MOST) for p in self.parts])  # a row must score more than this
        self.score = np.full((self.top.size, self.k), _LEAST)
        self.row = np.zeros((self.top.size, self.k), np.int64)
        self.parts = []

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take notice of further rows, whose ids are larger than those of all rows before."""
        if self.parts:
            self._start()
        n_anchors, n_rows = _TILE
        for r in range(0, len(ids), n_rows):
            for a in range(0, len(self.ids), n_anchors):
                scores = _products(self.vectors[a:a + n_anchors], vectors[r:r + n_rows])
                i, j = np.nonzero(scores > self.below[a:a + n_anchors].min(1)[:, None])
                s, i, j = scores[i, j].astype(np.int64), i + a, j + r
                fits = ((self.labels[i] == labels[j]) == self.same_label) & (self.ids[i] != ids[j])
                s, i, j = s[fits], i[fits], j[fits]
                for w in range(self.top.shape[1]):
                    here = (s > self.below[i, w]) & (s <= self.top[i, w])
                    if here.any():
                        self._keep(i[here], w, s[here], ids[j[here]])

    def _keep(self, anchor: np.ndarray, w: int, score: np.ndarray, row: np.ndarray) -> None:
        place = anchor * self.top.shape[1] + w
        touched = np.unique(place)
        place = np.concatenate([np.repeat(touched, self.k), place])
        score = np.concatenate([self.score[touched].ravel(), score])
        row = np.concatenate([self.row[touched].ravel(), row])
        order = np.lexsort((row, ~score, place))  # ~ turns the order round and cannot overflow
        rank = np.arange(len(order)) - np.searchsorted(place[order], place[order])
        order, rank = order[rank < self.k], rank[rank < self.k]
        self.score[place[order], rank], self.row[place[order], rank] = score[order], row[order]
        at = touched // self.top.shape[1]
        self.below[at, w] = np.maximum(self.below[at, w], self.score[touched, self.k - 1])  # equal scores with larger ids lose

    def found(self) -> pa.RecordBatch:
        """(anchor, row, score) of every row kept for any window, once."""
        if self.parts:
            self._start()
        anchor = np.repeat(self.ids, self.score.size // max(len(self.ids), 1))
        held = self.score.ravel() != _LEAST
        rows = np.unique(np.stack([anchor[held], self.row.ravel()[held], self.score.ravel()[held]]), axis=1)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in rows], names=["anchor_id", "id", "score"])


def _search(same_label: bool, k: int, scale: int, lowest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Best rows for the anchors of each group; in a group the anchors come first, then the rows by id."""
    def windows(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        if same_label:
            return np.full((len(part), 1), _MOST), np.full((len(part), 1), _LEAST)
        top = part.column("tops")
        tops = np.full((len(part), max(top.value_lengths().to_numpy(zero_copy_only=False), default=0)), _LEAST)
        for i, scores in enumerate(top.to_pylist()):
            tops[i, :len(scores)] = scores
        return tops, np.where(tops == _LEAST, _MOST, -(-lowest * np.where(tops == _LEAST, 0, tops) // 100) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, of = None, None
        for batch in batches:
            group = batch.column("group").to_numpy(zero_copy_only=False)
            is_row = batch.column("is_row").to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(group) != 0) | (np.diff(is_row.astype(np.int8)) != 0)) + 1
            for lo, hi in zip([0, *cuts], [*cuts, len(group)]):
                if hi == lo:
                    continue
                if block is None or group[lo] != of:
                    if block is not None and block.has_anchors:
                        yield block.found()
                    block, of = _Block(same_label, k), group[lo]
                part = batch.slice(lo, hi - lo)
                ids, labels = (part.column(c).to_numpy(zero_copy_only=False) for c in ("id", "label"))
                vectors = _components(part.column("vector"), scale)
                if is_row[lo]:
                    if block.has_anchors:
                        block.search(ids, labels, vectors)
                else:
                    block.add(ids, labels, vectors, *windows(part))
        if block is not None and block.has_anchors:
            yield block.found()

    return run


def _fill(k: int, lowest: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Open a window at each positive and put the next k negatives above its lower end into it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        names = [f.split()[0] for f in RESULT.split(", ")]
        kinds = [pa.int32() if n == "rank" else pa.int64() for n in names]
        for batch in batches:
            out = []
            for a, score, is_negative, row in zip(*(batch.column(c).to_pylist() for c in ("anchor_id", "score", "is_negative", "id"))):
                if a != anchor:
                    anchor, windows = a, []
                if not is_negative:
                    windows.append([row, score, 0])
                    continue
                for w in windows:
                    if w[2] < k and lowest * w[1] <= 100 * score:
                        w[2] += 1
                        out.append((a, w[0], w[2], row, w[1], score))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out) if out else [[]] * len(names), kinds)], names=names)

    return run


def mine_hard_negatives(rows: DataFrame, anchors: Column, id: str = "vec_id", vector: str = "embedding", label: str = "label",
                        n_positives: int = 5, n_negatives: int = 5, lowest: int = 80, scale: int = 256) -> DataFrame:
    """The best negatives for each positive of each anchor.

    `anchors` is a condition on the rows.  A score is the inner product of two vectors whose components x were
    made whole as floor(scale * x); it is exact below 2**53.  Higher scores come first, ties by smaller id.  An
    anchor's positives are its first n_positives other rows of the same label.  Each gets the first n_negatives
    rows of another label that score between `lowest` percent of the positive's score and that score.

    Rows with a null id, label, vector or component, or with a component that isn't finite, take no part.  Of
    several rows with one id, the first by label and vector counts.  A shorter vector counts as filled up with
    zeros.  Anchors without positives, and positives without negatives, give no rows, like an empty table.
    Other columns are not read.
    """
    spark = rows.sparkSession
    finite = F.forall(F.col("vector"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select(F.col(quoted(id)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"),
                       F.col(quoted(vector)).alias("vector"), anchors.alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite).groupBy("id").agg(
        F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select("id", "r.*")
    queries = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    n_blocks = max(1, -(-queries.count() // ANCHOR_BLOCK))
    n_stripes = int(spark.conf.get("spark.sql.shuffle.partitions"))

    def against_all(queries: DataFrame, same_label: bool, k: int) -> DataFrame:
        """Each block of anchors meets each stripe of rows in one group."""
        block, stripe = F.pmod(F.xxhash64("id"), F.lit(n_blocks)), F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(n_stripes))
        asked = queries.select(F.explode(F.sequence(block, block + (n_stripes - 1) * n_blocks, F.lit(n_blocks).cast("long"))).alias("group"),
                               F.lit(False).alias("is_row"), "id", "label", "vector", "tops")
        held = rows.select(F.explode(F.sequence(stripe * n_blocks, stripe * n_blocks + (n_blocks - 1))).alias("group"),
                           F.lit(True).alias("is_row"), "id", "label", "vector", F.lit(None).cast("array<long>").alias("tops"))
        met = asked.unionByName(held).repartition(n_stripes * n_blocks, "group").sortWithinPartitions("group", "is_row", "id")
        return met.mapInArrow(_search(same_label, k, scale, lowest), _FOUND)

    first = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = against_all(queries.withColumn("tops", F.lit(None).cast("array<long>")), True, n_positives).withColumn(
        "place", F.row_number().over(first)).where(F.col("place") <= n_positives).drop("place")
    tops = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("score").alias("tops"))
    negatives = against_all(queries.join(tops, "id"), False, n_negatives)
    scored = positives.withColumn("is_negative", F.lit(False)).unionByName(negatives.withColumn("is_negative", F.lit(True)))
    by_score = scored.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "is_negative", "id")
    return by_score.mapInArrow(_fill(n_negatives, lowest), RESULT)
