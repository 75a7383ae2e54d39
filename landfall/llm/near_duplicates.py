"""Groups of near-duplicate texts by an LSH forest.

Texts with the same word shingles are one node.  Each node has a MinHash signature, cut into
segments.  Every segment gives one sorted order of all nodes, in which similar nodes stand close
together: the longer the common prefix, the closer.  Each node is compared with the neighbours that
share a prefix with it; in crowded regions those with the longest common prefix come first, so the
depth follows the region.  The compared sketches only choose candidates: links are confirmed on the
full shingle sets.

What the orders miss is then found exactly.  Two sets of n and m shingles that are similar enough have
so many in common that the first few of each, in any order that holds for all texts, share one.  Nodes
of different groups that share such a shingle are compared.  The order puts shingles of crowds last, so
that the texts of a crowd meet by what sets them apart from the rest of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm import text as T
from landfall.llm.frames import stored

SHINGLE_WORDS = 5
SIMILARITY = 0.85
ORDERS = 16
DEPTH = 8
#: Neighbours in one order that a node is compared with, and the most similar of them that become candidates.
NEIGHBOURS = 128
BEST = 3
#: How far a sketch's estimate may lie below the similarity asked for: four standard deviations.
MARGIN = 0.15
#: Nodes that share a leading shingle before it counts as one of a crowd.
CROWD = 100
#: One text in so many is looked at to learn which shingles are common, and how many of these are told apart from the rest.
LOOKED_AT = 16
COMMON = 1 << 20
#: As MARGIN, for nodes that share a leading shingle: more than nine standard deviations.
WIDE_MARGIN = 0.35
#: Ratio of the largest to the smallest set size that are treated alike when leading shingles are compared.
SIZE_STEP = 1.02

_DOC_BITS = np.uint64(12)
_N = ORDERS * DEPTH
_FACTORS = (T.mix(np.arange(1, _N + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (T.mix(np.arange(1001, _N + 1001, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(s: T.Slice, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text of a slice, one text after the other, and where each text's begin."""
    w = T.words(s, T.SPACED_LOWER)
    place, h = T.whole_windows(w, size)
    doc = w.doc[place]
    for i in np.flatnonzero((w.counts > 0) & (w.counts < size)):  # too few words: the whole text is one shingle
        n = w.counts[i]
        h = np.append(h, T.windows(w.hash[w.first[i]:w.first[i + 1]], int(n)) + np.uint64(n))
        doc = np.append(doc, i)
    key = np.sort((doc.astype(np.uint64) << (np.uint64(64) - _DOC_BITS)) | (h >> _DOC_BITS))
    if len(key):
        key = key[np.concatenate([[True], key[1:] != key[:-1]])]
    counts = np.bincount((key >> (np.uint64(64) - _DOC_BITS)).astype(np.int64), minlength=s.n_docs)
    return key << _DOC_BITS, np.concatenate([[0], np.cumsum(counts)])


def _binaries(rows: np.ndarray) -> pa.Array:
    """One binary value for each row of a byte matrix."""
    offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]).buffers()[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, offsets, pa.py_buffer(rows.tobytes())])


def _lists(values: list[np.ndarray], counts: list[np.ndarray]) -> pa.Array:
    """Lists of shingles with the given lengths."""
    ends = np.cumsum(np.concatenate([np.zeros(1, np.int64), *counts])).astype(np.int32)
    flat = np.concatenate([np.empty(0, np.uint64), *values]) >> _DOC_BITS
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.view(np.int64)))


def whole_sets(texts: pa.Array) -> pa.Array:
    """All shingles of each text in ascending order."""
    parts = [shingle_sets(s) for s in T.slices(texts)]
    return _lists([sets for sets, _ in parts], [np.diff(first) for _, first in parts])


def leading(sets: np.ndarray, counts: np.ndarray, size: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The first shingles of each set, as many as asked for: in ascending order, but common ones last, the most common at the end."""
    if len(common) and len(sets):
        by_value = np.argsort(common)
        at = np.minimum(np.searchsorted(common[by_value], sets), len(common) - 1)
        rank = np.where(common[by_value][at] == sets, by_value[at] + 1, 0)
        if rank.any():
            sets = sets[np.lexsort((sets, rank, np.repeat(np.arange(len(counts)), counts)))]
    first = np.cumsum(counts) - counts
    return sets[np.repeat(first - np.cumsum(size) + size, size) + np.arange(size.sum())]


def signatures(texts: pa.Array, similarity: float, common: np.ndarray) -> pa.Array:
    """Number of shingles, two hashes of the whole set, a signature of 16-bit values, and the leading shingles of each text."""
    counts, sums, marks, leads, sizes = [], [], [], [], []
    percent = round(100 * similarity)
    for s in T.slices(texts):
        sets, first = shingle_sets(s)
        n = np.diff(first)
        some = np.flatnonzero(n)
        total = np.zeros((2, s.n_docs), dtype=np.uint64)
        mark = np.zeros((s.n_docs, _N), dtype="<u2")
        if len(some):
            at = first[some]
            total[0, some] = np.add.reduceat(T.mix(sets), at)
            total[1, some] = np.add.reduceat(T.mix(sets + np.uint64(1)), at)
            x = (T.mix(sets + np.uint64(2)) >> np.uint64(32)).astype(np.uint32)
            for k in range(_N):
                mark[some, k] = np.minimum.reduceat((x ^ _SHIFTS[k]) * _FACTORS[k], at) & np.uint32(0xFFFF)
        sizes.append(np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0))
        leads.append(leading(sets, n, sizes[-1], common))
        counts.append(n)
        sums.append(total)
        marks.append(mark)
    data = np.concatenate(marks) if marks else np.empty((0, _N), "<u2")
    total = np.concatenate(sums, axis=1) if sums else np.empty((2, 0), np.uint64)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(counts) if counts else [], pa.int64()), pa.array(total[0].view(np.int64)), pa.array(total[1].view(np.int64)),
         _binaries(data.view(np.uint8).reshape(-1, 2 * _N)), _lists(leads, sizes)], names=["n", "set_a", "set_b", "signature", "leading"])


def sketches(marks: pa.Array) -> pa.Array:
    """Two bits for each value of a signature."""
    two = (np.frombuffer(b"".join(marks.to_pylist()), dtype="<u2").reshape(-1, _N) >> 8) & 3
    return _binaries(np.packbits(np.concatenate([two & 1, two >> 1], axis=1).astype(bool), axis=1))


def estimated(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Similarity of texts by their sketches."""
    differ, half = a ^ b, a.shape[1] // 2
    equal = 1 - np.bitwise_count(differ[:, :half] | differ[:, half:]).sum(axis=1) / _N
    return (4 * equal - 1) / 3  # values that differ still agree in two bits once in four


def orders(marks: pa.Array) -> pa.Array:
    """For each signature one sort key per order, and its sketch."""
    data = np.frombuffer(b"".join(marks.to_pylist()), dtype="<u2").reshape(-1, _N)
    number = np.broadcast_to(np.arange(ORDERS, dtype=np.uint8)[None, :, None], (len(data), ORDERS, 1))
    places = np.concatenate([number, data.astype(">u2").view(np.uint8).reshape(-1, ORDERS, 2 * DEPTH)], axis=2)
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(np.arange(len(data) + 1, dtype=np.int32) * ORDERS), _binaries(places.reshape(-1, 2 * DEPTH + 1))),
         sketches(marks)], names=["places", "sketch"])


def neighbours(rows: pa.Table, similarity: float) -> pa.Table:
    """Candidate pairs among rows that are sorted by place: each node's most similar neighbours by their sketches."""
    size = rows.num_rows
    node, n = rows.column("node").to_numpy(), rows.column("n").to_numpy()
    place = np.frombuffer(b"".join(rows.column("place").to_pylist()), dtype=np.uint8).reshape(size, -1)
    sketch = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint64).reshape(size, -1)
    region = np.concatenate([[0], np.cumsum((place[1:, :3] != place[:-1, :3]).any(axis=1))])  # the order and its first value
    a, b, like = [], [], []
    for step in range(1, min(NEIGHBOURS, size - 1) + 1):
        i = np.flatnonzero(region[step:] == region[:-step])
        if not len(i):
            break
        i = i[np.minimum(n[i], n[i + step]) >= similarity * np.maximum(n[i], n[i + step])]
        estimate = estimated(sketch[i], sketch[i + step])
        close = estimate >= similarity - MARGIN
        a.append(i[close])
        b.append(i[close] + step)
        like.append(estimate[close])
    if not a:
        return pa.table({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64()), "estimate": pa.array([], pa.float64())})
    a, b, like = np.concatenate(a), np.concatenate(b), np.concatenate(like)
    ends, other, both = np.concatenate([a, b]), np.concatenate([b, a]), np.concatenate([like, like])
    order = np.lexsort((-both, ends))
    rank = np.arange(len(order)) - np.searchsorted(ends[order], ends[order])
    best = order[rank < BEST]
    return pa.table({"a": node[ends[best]], "b": node[other[best]], "estimate": both[best]})


def candidates(nodes: DataFrame, similarity: float) -> DataFrame:
    """Pairs of nodes (a < b) that stand close together in one of the sorted orders, with the estimated similarity."""
    placed = F.arrow_udf(orders, "places array<binary>, sketch binary")
    rows = nodes.select("node", "n", placed("signature").alias("r")).select("node", "n", F.explode("r.places").alias("place"), "r.sketch")

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tail = None  # the last rows come again before the next batch, so neighbours meet across batches
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([tail, table]) if tail is not None else table
            yield from neighbours(table, similarity).to_batches()
            tail = table.slice(max(0, table.num_rows - NEIGHBOURS))

    pairs = rows.repartitionByRange("place", "node").sortWithinPartitions("place", "node").mapInArrow(linked, "a long, b long, estimate double")
    return pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.max("estimate").alias("estimate"))


def similar(first: pa.Array, second: pa.Array, similarity: float) -> pa.Array:
    """Whether the full shingle sets of two texts are as similar as asked for."""
    out = []
    for at in range(0, len(first), 256):
        sides = []
        for texts in (first.slice(at, 256), second.slice(at, 256)):
            sets, counts = [], []
            for s in T.slices(texts):
                part, begin = shingle_sets(s)
                sets.append(part)
                counts.append(np.diff(begin))
            sides.append((np.concatenate(sets), np.concatenate(counts)))
        n = sides[0][1] + sides[1][1]
        doc = np.concatenate([np.repeat(np.arange(len(c)), c) for _, c in sides]).astype(np.uint64)
        key = np.sort((doc << np.uint64(52)) | (np.concatenate([h for h, _ in sides]) >> _DOC_BITS))
        common = np.bincount((key[1:][key[1:] == key[:-1]] >> np.uint64(52)).astype(np.int64), minlength=len(n))
        out.append(100 * common >= round(100 * similarity) * (n - common))
    return pa.array(np.concatenate(out) if out else [], pa.bool_())


def confirmed(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full texts are similar enough."""
    @F.arrow_udf("boolean")
    def test(first: pa.Array, second: pa.Array) -> pa.Array:
        return similar(first, second, similarity)

    return (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .where(test("text_a", "text_b")).select("a", "b"))


def components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from each linked node: node, root."""
    both = stored(links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b"))))
    roots = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("root")))
    while True:
        near = both.join(roots.select(F.col("node").alias("b"), "root"), "b").groupBy(F.col("a").alias("node")).agg(F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        far = roots.select(F.col("node").alias("root"), F.col("root").alias("far"))
        moved = stored(lower.join(far, "root", "left").select("node", "old", F.least("root", F.coalesce("far", "root")).alias("root")))
        if moved.where("root < old").isEmpty():
            return roots
        roots = moved.select("node", "root")


def _rooted(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Pairs with the root of either end; a node without links is its own."""
    for end in ("a", "b"):
        pairs = pairs.join(roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}")), end, "left").withColumn(
            f"root_{end}", F.coalesce(f"root_{end}", end))
    return pairs


def texts_of(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Text of each node, which doc_id and text_key name."""
    wanted = nodes.select("node", F.col("doc_id").alias("id"), "text_key")
    found = docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("key") == F.col("text_key")))
    return found.select("node", "text").dropDuplicates(["node"])


def _grouped(rows: DataFrame, roots: DataFrame) -> DataFrame:
    """Rows with their node's root; a node without links is its own."""
    return rows.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))


def common_shingles(source: DataFrame) -> np.ndarray:
    """Shingles that many texts have, by a look at some of the texts; the most common last.

    They only decide in which order shingles are compared, not what is found.
    """
    some = source.where(F.pmod("key", F.lit(LOOKED_AT)) == 0).dropDuplicates(["key"])
    uses = some.select(F.explode(F.arrow_udf(whole_sets, "array<long>")("text")).alias("shingle")).groupBy("shingle").count()
    most = uses.where(F.col("count") > max(1, CROWD // LOOKED_AT // 2)).orderBy(F.desc("count"), "shingle").limit(COMMON)
    # as an Arrow column: sorted in a task, and 8 bytes each on the driver
    return most.select("shingle").toArrow().column("shingle").to_numpy()[::-1].astype(np.uint64) << _DOC_BITS


def shared_shingles(nodes: DataFrame) -> DataFrame:
    """Leading shingles that several nodes have: node, n, place, shingle and uses."""
    rows = nodes.select("node", "n", F.posexplode("leading").alias("place", "shingle"))
    return stored(rows.join(rows.groupBy("shingle").agg(F.count("*").alias("uses")).where("uses > 1"), "shingle"))


def _main_groups(rows: DataFrame) -> DataFrame:
    """The group that has most of the nodes with each shingle."""
    return rows.groupBy("shingle", "root").count().groupBy("shingle").agg(F.max_by("root", F.struct("count", "root")).alias("main"))


def pairs_apart(rows: DataFrame, similarity: float) -> DataFrame:
    """All pairs of nodes (a < b) in different groups that may be similar enough, by their leading shingles."""
    percent, step = round(100 * similarity), math.log(SIZE_STEP)

    def level(n: Column) -> Column:
        return F.floor(F.log(n) / step).cast("int")

    # a node of n shingles meets one of m only if both have the shingle among their first n - c + 1 and m - c + 1,
    # where c is what they must have in common
    least = F.greatest(F.ceil(F.exp(F.col("other") * step) - 1e-6), F.ceil(F.col("n") * percent / 100 - 1e-6))
    levels = F.sequence(level(F.ceil(F.col("n") * percent / 100 - 1e-6)), level(F.floor(F.col("n") * 100 / percent + 1e-6)))
    crowd = F.col("uses") > CROWD  # only there it pays to tell sizes apart before nodes meet
    sized = rows.join(_main_groups(rows), "shingle").withColumn("own", F.when(crowd, level(F.col("n"))).otherwise(-1)).withColumn(
        "other", F.explode(F.when(crowd, levels).otherwise(F.array(F.lit(-1))))).where(
        percent * (F.col("n") + least) <= (100 + percent) * (F.col("n") - F.col("place")))
    # of two groups at least one is not the main one
    a = sized.where("root != main").select("shingle", "own", "other", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "place", "root")])
    b = sized.select("shingle", F.col("own").alias("other"), F.col("other").alias("own"), *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "place", "root")])
    common = percent * (F.col("n_a") + F.col("n_b"))
    met = a.join(b, ["shingle", "own", "other"]).where(
        (F.col("root_a") != F.col("root_b")) & (common <= (100 + percent) * (F.col("n_a") - F.col("place_a")))
        & (common <= (100 + percent) * (F.col("n_b") - F.col("place_b"))))
    return met.select(F.least("node_a", "node_b").alias("a"), F.greatest("node_a", "node_b").alias("b")).distinct()


def hubs_of(links: DataFrame, roots: DataFrame) -> DataFrame:
    """The most linked node of each group: root, hub."""
    degree = links.select(F.explode(F.array("a", "b")).alias("node")).groupBy("node").count()
    return degree.join(roots, "node").groupBy("root").agg(F.max_by("node", F.struct("count", -F.col("node"))).alias("hub"))


def linked_nodes(nodes: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Root of every node that has links.  `docs` gives the text of a node by doc_id and text_key."""
    pairs = stored(candidates(nodes, similarity))
    texts = stored(texts_of(nodes.join(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), "node", "left_semi"), docs))
    # first each node's most similar neighbour, then only what would still join two groups
    top = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.col("b").alias("to"), "estimate"),
                                         F.struct(F.col("b").alias("node"), F.col("a").alias("to"), "estimate"))).alias("p")).select("p.*")
    top = top.groupBy("node").agg(F.max_by("to", F.struct("estimate", -F.col("to"))).alias("to"))
    tried = top.select(F.least("node", "to").alias("a"), F.greatest("node", "to").alias("b")).distinct()
    links = stored(confirmed(tried, texts, similarity))
    roots = components(links)
    apart = _rooted(pairs.join(tried, ["a", "b"], "left_anti"), roots).where("root_a != root_b")
    links = links.unionAll(stored(confirmed(apart.select("a", "b"), texts, similarity)))
    roots = components(links)

    rows = shared_shingles(nodes)
    sketched = stored(nodes.select("node", F.arrow_udf(sketches, "binary")("signature").alias("sketch")))

    @F.arrow_udf("boolean")
    def near(first: pa.Array, second: pa.Array) -> pa.Array:
        a, b = (np.frombuffer(b"".join(x.to_pylist()), dtype=np.uint64).reshape(len(x), -1) for x in (first, second))
        return pa.array(estimated(a, b) >= similarity - WIDE_MARGIN)

    def linked(met: DataFrame) -> DataFrame:
        for end in ("a", "b"):
            met = met.join(sketched.select(F.col("node").alias(end), F.col("sketch").alias(f"sketch_{end}")), end)
        met = stored(met.where(near("sketch_a", "sketch_b")).select("a", "b"))
        if met.isEmpty():
            return met
        ends = met.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        return stored(confirmed(met, stored(texts_of(nodes.join(ends, "node", "left_semi"), docs)), similarity))

    # variants of one text are close to it but not to each other: as long as groups grow, crowds are compared with their main group's hub
    crowds = rows.where(F.col("uses") > CROWD)
    while not crowds.isEmpty():
        grouped = _grouped(crowds, roots)
        to_hub = grouped.join(_main_groups(grouped), "shingle").where("root != main").select("node", F.col("main").alias("root")).distinct()
        to_hub = to_hub.join(hubs_of(links, roots), "root").select(F.least("node", "hub").alias("a"), F.greatest("node", "hub").alias("b")).distinct()
        more = linked(to_hub)
        if more.isEmpty():
            break
        links = links.unionAll(more)
        roots = components(links)
    more = linked(pairs_apart(_grouped(rows, roots), similarity))
    return roots if more.isEmpty() else components(links.unionAll(more))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """Group of every row: doc_id, n_shingles, component_id and kept.

    component_id is the smallest id that links lead to from the row; the row with that id is kept.
    Texts without words are linked with nothing.  Ids should be unique: rows that share one are kept
    or dropped together.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("key"))
    common = docs.sparkSession.sparkContext.broadcast(common_shingles(source))  # at most COMMON numbers

    @F.arrow_udf("n long, set_a long, set_b long, signature binary, leading array<long>")
    def made(texts: pa.Array) -> pa.Array:
        return signatures(texts, similarity, common.value)

    marked = stored(source.select("doc_id", F.col("key").alias("text_key"), made("text").alias("m")).select("doc_id", "text_key", "m.*"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "text_key")).alias("first")
    classes = marked.where("n > 0").groupBy("set_a", "set_b", "n").agg(first, F.min("signature").alias("signature"), F.min("leading").alias("leading"))
    classes = stored(classes.select("set_a", "set_b", "n", "first.doc_id", "first.text_key", "signature", "leading", F.monotonically_increasing_id().alias("node")))
    roots = linked_nodes(classes.select("node", "n", "signature", "leading", "doc_id", "text_key"), source, similarity)
    rooted = classes.join(roots, "node", "left").select("set_a", "set_b", "doc_id", F.coalesce("root", "node").alias("root"))
    lowest = rooted.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    groups = stored(rooted.join(lowest, "root").select("set_a", "set_b", "component_id"))
    with_words = marked.where("n > 0").select("doc_id", "n", "set_a", "set_b").join(groups, ["set_a", "set_b"]).select("doc_id", "n", "component_id")
    without = marked.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return with_words.unionAll(without).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def without_near_duplicates(docs: DataFrame, text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row of each near-duplicate group, with all its columns; repeated rows are such a group too."""
    numbered = stored(docs.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("number")))
    groups = near_duplicates(numbered.select("number", F.col("row")[text].alias("text")), "number", similarity=similarity)
    return numbered.join(groups.where("kept").select(F.col("doc_id").alias("number")), "number", "left_semi").select("row.*")


def grouped_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85 on shingles of five words."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
