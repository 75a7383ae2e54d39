"""Find benchmark passages in training text with a distributed positional inverted index.

The corpus is cut into blocks of whole documents.  For each block the index stores every word with
the list of its positions.  A passage is searched by intersecting its words' lists, each moved back
by the word's place in the passage, from the rarest word on; the list runs empty after a word or
two unless the passage is there.  With some slack, words may also stand a few places off.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import stored

WINDOW = 10
BLOCK_WORDS = 2_000_000
#: Characters of benchmark text that are searched for in one go; a larger benchmark takes more goes.
PASSAGE_CHARS = 8_000_000


def _block(number: int, ids: list[pa.Array], counts: np.ndarray, h: np.ndarray, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of one block: its documents, then its words with their positions."""
    doc = np.repeat(np.arange(len(counts)), counts)
    place = (np.arange(len(h)) + doc).astype(np.int32)  # one place between documents stays free, so no passage spans two
    begin = np.cumsum(counts) - counts + np.arange(len(counts))
    n = len(counts)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.full(n, number)), pa.concat_arrays(ids), pa.array(begin.astype(np.int64)), pa.array(counts.astype(np.int64)),
         pa.nulls(n, pa.int64()), pa.nulls(n, pa.list_(pa.int32()))], names=names)
    order = np.argsort(h, kind="stable")
    h = h[order]
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.empty(0, np.int64)
    ends = np.append(first, len(h))
    for at in range(0, len(first), 20_000):
        cut = ends[at:at + 20_001]
        k = len(cut) - 1
        positions = pa.ListArray.from_arrays(pa.array((cut - cut[0]).astype(np.int32)), pa.array(place[order[cut[0]:cut[-1]]]))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(k, number)), pa.nulls(k, ids[0].type), pa.nulls(k, pa.int64()), pa.nulls(k, pa.int64()),
             pa.array(h[cut[:-1]].view(np.int64)), positions], names=names)


def positional_index(docs: DataFrame, key: str = "doc_id", text: str = "text", block_words: int = BLOCK_WORDS) -> DataFrame:
    """Write the index of a text column under the checkpoint folder and read it back.

    Rows with a `term` hold a word's hash and its positions in a block.  Rows without hold a
    document: its key, the position of its first word and its number of words.  Null texts have none.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids, counts, hashes, held = [], [], [], 0
        for batch in batches:
            for s in T.slices(batch.column(1)):
                w = T.words(s, T.ALNUM_LOWER)
                ids.append(batch.column(0).slice(s.first, s.n_docs))
                counts.append(w.counts)
                hashes.append(w.hash)
                held += len(w.hash)
                if held >= block_words:
                    yield from _block(number, ids, np.concatenate(counts), np.concatenate(hashes), names)
                    ids, counts, hashes, held, number = [], [], [], 0, number + 1
        if ids:
            yield from _block(number, ids, np.concatenate(counts), np.concatenate(hashes), names)

    kind = docs.schema[key].dataType.simpleString()
    names = ["block", "key", "start", "n_words", "term", "positions"]
    return stored(docs.select(F.col(key), F.col(text).cast("string")).mapInArrow(
        build, f"block long, key {kind}, start long, n_words long, term long, positions array<int>"))


@dataclass
class Passages:
    """Distinct windows of benchmark items: their words' hashes one after the other, and the items of each."""

    terms: np.ndarray
    first: np.ndarray  # one more for the end
    items: list[list[str]]


def passages(item_ids: list[str], texts: list[str | None], window: int = WINDOW) -> Passages:
    """All windows of each item's words; an item with fewer words is one window, one without words none."""
    found: dict[bytes, list[str]] = {}
    for s in T.slices(pa.array(texts, pa.string())):
        w = T.words(s, T.ALNUM_LOWER)
        for i in range(s.n_docs):
            h = w.hash[w.first[i]:w.first[i + 1]]
            for at in range(max(1, len(h) - window + 1) if len(h) else 0):
                owners = found.setdefault(h[at:at + window].tobytes(), [])
                if not owners or owners[-1] != item_ids[s.first + i]:
                    owners.append(item_ids[s.first + i])
    return Passages(np.frombuffer(b"".join(found), dtype=np.uint64).view(np.int64),
                    np.concatenate([[0], np.cumsum([len(k) // 8 for k in found])]).astype(np.int64), list(found.values()))


def search_block(terms: np.ndarray, ends: np.ndarray, positions: np.ndarray, wanted: Passages, slack: int) -> Iterator[tuple[int, np.ndarray]]:
    """Every window that occurs in a block, with the places where it starts."""
    if not len(terms) or not len(wanted.terms):
        return
    order = np.argsort(terms)
    at = np.minimum(np.searchsorted(terms[order], wanted.terms), len(terms) - 1)
    row = order[at]
    there = np.logical_and.reduceat(terms[row] == wanted.terms, wanted.first[:-1])
    size = np.diff(ends)[row]
    for w in np.flatnonzero(there):
        span = slice(wanted.first[w], wanted.first[w + 1])
        rows, rarest = row[span], np.argsort(size[span], kind="stable")
        start = None
        for k in rarest:
            places = positions[ends[rows[k]]:ends[rows[k] + 1]]
            if start is None:
                start = places - k
                continue
            near = np.searchsorted(places, start + k - slack)  # the first place that isn't too early
            start = start[(near < len(places)) & (places[np.minimum(near, len(places) - 1)] <= start + k + slack)]
            if not len(start):
                break
        if len(start):
            yield w, start


def find_passages(index: DataFrame, benchmark: DataFrame, item_id: str = "item_id", text: str = "text", window: int = WINDOW,
                  slack: int = 0, passage_chars: int = PASSAGE_CHARS) -> DataFrame:
    """Benchmark passages in each indexed document.

    One row for each document: its key, n_words, `spans` (first and last word of every match) and
    `items` (the items, as strings, that have a match), both empty if there is none.
    With `slack` above 0, words may stand that many places off their place in the passage.
    """
    spark = index.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(text).alias("text")).where("text is not null and item is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(1, -(-total // passage_chars))
    results = []
    for part in range(parts):  # each go holds a bounded share of the benchmark in memory
        rows = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part).collect()
        wanted = passages([r.item for r in rows], [r.text for r in rows], window)
        known = spark.createDataFrame(pd.DataFrame({"term": np.unique(wanted.terms), "known": True}), "term long, known boolean")
        relevant = index.join(F.broadcast(known), "term", "left").where("term is null or known").select(index.columns)
        results.append(_search(relevant, spark.sparkContext.broadcast(wanted), slack))
    if parts == 1:
        return results[0].drop("block", "start")
    merged = results[0]
    for more in results[1:]:
        merged = merged.unionAll(more)
    return merged.groupBy("block", "start", "key", "n_words").agg(
        F.flatten(F.collect_list("spans")).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).drop("block", "start")


def _search(relevant: DataFrame, wanted, slack: int) -> DataFrame:
    kind = relevant.schema["key"].dataType.simpleString()
    schema = f"block long, start long, key {kind}, n_words long, spans array<struct<first: long, last: long>>, items array<string>"

    def search(rows: pa.Table) -> pa.Table:
        is_doc = rows.column("term").is_null().to_numpy()
        docs = rows.filter(pa.array(is_doc)).sort_by("start")
        lists = rows.filter(pa.array(~is_doc))
        begin = docs.column("start").to_numpy()
        positions = lists.column("positions").combine_chunks()
        positions = positions if isinstance(positions, pa.ListArray) else pa.concat_arrays(positions.chunks)
        ends = positions.offsets.to_numpy()
        values = positions.values.to_numpy()
        spans: dict[int, set] = {}
        owners: dict[int, set] = {}
        for w, start in search_block(lists.column("term").to_numpy(), ends, values, wanted.value, slack):
            n = wanted.value.first[w + 1] - wanted.value.first[w]
            for d, a in zip((np.searchsorted(begin, start, side="right") - 1).tolist(), start.tolist()):
                spans.setdefault(d, set()).add((a - int(begin[d]), a - int(begin[d]) + int(n) - 1))
                owners.setdefault(d, set()).update(wanted.value.items[w])
        found = range(docs.num_rows)
        out = {c: docs.column(c) for c in ("block", "start", "key", "n_words")}
        out["spans"] = pa.array([[{"first": a, "last": b} for a, b in sorted(spans.get(d, ()))] for d in found],
                                pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())])))
        out["items"] = pa.array([sorted(owners.get(d, ())) for d in found], pa.list_(pa.string()))
        return pa.table(out)

    return relevant.groupBy("block").applyInArrow(search, schema)


def words_in_spans(spans: str = "spans"):
    """Number of words that a document's spans cover, each counted once."""
    return F.aggregate(
        F.array_sort(spans), F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("last")),
        lambda a, s: F.struct((a.n + F.greatest(s.last - F.greatest(s.first - 1, a.last), F.lit(0).cast("long"))).alias("n"),
                              F.greatest(a.last, s.last).alias("last")), lambda a: a.n)


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document lie in benchmark passages, and of which items."""
    index = positional_index(spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text"))
    found = find_passages(index, spark.read.parquet(f"{tables}/benchmark.parquet"))
    return found.select(
        F.col("key").alias("doc_id"), "n_words", words_in_spans().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"))


def without_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = WINDOW) -> DataFrame:
    """The rows whose text holds no benchmark passage, with all their columns, whatever their names.

    Null and empty texts hold none, and an empty benchmark drops nothing.
    """
    key = F.concat_ws(":", F.xxhash64(text), F.xxhash64(F.reverse(text)))  # equal texts share their verdict
    index = positional_index(docs.select(key.alias("text_key"), F.col(text).alias("text")), "text_key")
    found = find_passages(index, benchmark, window=window).where(F.size("spans") > 0)
    name = "found_key"
    while name in [c.lower() for c in docs.columns]:
        name += "_"
    return docs.join(stored(found.select(F.col("key").alias(name)).distinct()), key == F.col(name), "left_anti")
