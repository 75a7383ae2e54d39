"""Pack tokenised documents into sequences of a fixed length.

Only documents longer than a sequence are cut.  Pieces are placed online: each goes into the open
sequence with the least free space that holds it.  A bitset with one bit for each amount of free
space finds that sequence in a few steps.  A fixed number of sequences is open at once; when one
more is needed, the fullest closes first.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.llm.frames import stored
from landfall.llm.tokens import default_tokenizer, encoder

CAPACITY = 2048
SEPARATOR = 0
#: Sequences that a task fills at once, and pieces that it sorts, the longest first, before placing them.
OPEN_SEQUENCES = 4096
LOOKAHEAD = 16384


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text",
                 ids: bool = False) -> DataFrame:
    """One row for each piece of each document: id, piece, start, length, ids_crc32 and, if asked for, its ids.

    Every document ends with the separator id, so null and empty texts are one piece of length 1.
    """
    with open(tokenizer, encoding="utf-8") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())  # one vocabulary file

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content.value).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, piece, start, found = [], [], [], []
                for i, got in enumerate(encode(part.column(1))):
                    got = np.append(got, np.uint32(SEPARATOR)).astype("<u4", copy=False)
                    for k, a in enumerate(range(0, len(got), capacity)):
                        row.append(i)
                        piece.append(k)
                        start.append(a)
                        found.append(got[a:a + capacity])
                columns = [part.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                           pa.array([len(x) for x in found], pa.int64()), pa.array([zlib.crc32(x) for x in found], pa.int64())]
                if ids:
                    columns.append(pa.ListArray.from_arrays(
                        pa.array(np.concatenate([[0], np.cumsum([len(x) for x in found])]), pa.int32()),
                        pa.array(np.concatenate(found).astype(np.int32) if found else [], pa.int32())))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    kind = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * ids
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * ids
    return docs.select(F.col(doc_id), F.col(text).cast("string")).mapInArrow(cut, schema)


class OpenSequences:
    """Sequences that still have room, by free space."""

    def __init__(self, capacity: int, limit: int):
        self.capacity, self.limit = capacity, limit
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.n_open = self.opened = 0

    def _take(self, room: int) -> int:
        sequence = self.free[room].pop()
        if not self.free[room]:
            self.bits ^= 1 << room
        self.n_open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """Sequence and offset for a piece."""
        fits = self.bits >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            sequence = self._take(room)
        else:
            if self.n_open >= self.limit:
                self._take((self.bits & -self.bits).bit_length() - 1)  # the fullest closes
            sequence, room = self.opened, self.capacity
            self.opened += 1
        left = room - length
        if left:
            self.free[left].append(sequence)
            self.bits |= 1 << left
            self.n_open += 1
        return sequence, self.capacity - room


def place_pieces(pieces: DataFrame, capacity: int = CAPACITY, open_sequences: int = OPEN_SEQUENCES, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Add sequence_id and offset to rows that have a length.

    Rows are dealt evenly to tasks that pack on their own, so no task sees them all.  Only narrow
    rows should come here: token ids are better joined afterwards.
    """
    schema = pieces.schema

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(capacity, open_sequences)
        base = TaskContext.get().partitionId() << 40

        def placed(rows: pa.Table) -> pa.Table:
            lengths = rows.column("length").to_numpy()
            order = np.argsort(-lengths, kind="stable")
            at = np.empty((len(order), 2), dtype=np.int64)
            for i, n in zip(order.tolist(), lengths[order].tolist()):
                at[i] = sequences.place(n)
            return rows.append_column("sequence_id", pa.array(at[:, 0] + base)).append_column("offset", pa.array(at[:, 1]))

        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(b.num_rows for b in held) >= lookahead:
                yield from placed(pa.Table.from_batches(held)).to_batches()
                held = []
        if held:
            yield from placed(pa.Table.from_batches(held)).to_batches()

    dealt = pieces.repartition(F.xxhash64("doc_id", "piece", "ids_crc32"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    return dealt.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def packed_tokens(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Packed pieces with their token ids: sequence_id and offset say where each goes.

    The ids are written once and joined to their places, so they are neither made twice nor packed in Python.
    The places are written too: a repeated task would meet its pieces in another order and place them anew.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, doc_id, text, ids=True).withColumn("row", F.monotonically_increasing_id()))
    places = stored(place_pieces(pieces.select("doc_id", "piece", "length", "ids_crc32", "row"), capacity).select("row", "sequence_id", "offset"))
    return pieces.join(places, "row").drop("row")


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    docs = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text")
    return place_pieces(token_pieces(docs, default_tokenizer()))
