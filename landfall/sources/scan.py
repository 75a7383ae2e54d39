"""Staging scan: all rows of a table's pending files, columns aligned by name and typed.

Files of one table may store columns in different orders and types (exporters differ), and most
deliveries are small.  Small files are read whole by tasks that each take many of them, as opening a
file costs more than its rows; their names never reach the driver.  Large files are grouped by their
kept-column layout, and each layout is read with one Parquet scan, which splits a file over tasks.  Its
schema is exactly what those files store (so no column is matched by another's case).  Both ways end in
the same conversion to the target types.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.functions import paths as P
from landfall.functions.types import convert, read_type
from landfall.sources.discovery import _filesystem, decode_scanned_uri, normalize_root, relative_path

# Executors need not have this package installed: the file reader travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: What staged rows hold before the columns of their table.
STAGING_COLUMNS = ("file_path", "row_index", "vintage", "DEST_SCHEMA", "file_id")

#: Files of at least so many bytes are split over tasks; smaller ones are read whole.
LARGE_FILE = 32 << 20

#: Bytes of small files that one task reads, about.
BYTES_PER_TASK = 128 << 20

_GLOB = re.compile(r"([\\\[\]{}*?])")


def escape_glob(path: str) -> str:
    """Escape glob characters so that a path such as ``a[1].parquet`` is read literally."""
    return _GLOB.sub(r"\\\1", path)


@contextmanager
def shared_listing(spark: SparkSession) -> Iterator[None]:
    """While open, Spark looks up named files with a few tasks a core.

    By default it starts one task for each path, up to 10,000, for every scan: most of the time of small loads.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@dataclass(frozen=True)
class Layout:
    columns: tuple[tuple[str, str], ...]
    files: tuple[str, ...]


def layouts(selected: DataFrame, files: DataFrame) -> list[Layout]:
    """Group the given files by kept-column layout (names and source types in file order).

    Returns file lists to the driver: metadata only, which Spark needs to plan a file scan.
    """
    sig = (
        selected.join(files.select("file_path"), "file_path", "left_semi")
        .groupBy("file_path")
        .agg(F.array_sort(F.collect_list(F.struct("kept_ordinal", "column_name", "source_type"))).alias("cols"))
        .select("file_path", F.transform("cols", lambda c: F.struct(c["column_name"], c["source_type"])).alias("cols"))
        .groupBy("cols")
        .agg(F.array_sort(F.collect_list("file_path")).alias("files"))
    )
    out = []
    for row in sig.collect():
        cols = tuple((c[0], c[1]) for c in row["cols"])
        out.append(Layout(cols, tuple(row["files"])))
    out.sort(key=lambda l: l.files[0])
    return out


def scan_layout(spark: SparkSession, root: str, layout: Layout, target: T.StructType) -> DataFrame:
    """Read one layout's files; output ``file_path``, ``row_index`` and the target columns."""
    root = normalize_root(root)
    stored = dict(layout.columns)
    schema = T.StructType([T.StructField(n, read_type(t), True) for n, t in layout.columns])
    paths = [escape_glob(f"{root}/{f}") for f in layout.files]
    cols = [
        relative_path(decode_scanned_uri(F.col("_metadata.file_path")), root).alias("file_path"),
        F.col("_metadata.row_index").alias("row_index"),
    ]
    for field in target.fields:
        if field.name in stored:
            cols.append(convert(F.col(f"`{field.name}`"), stored[field.name], field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    with shared_listing(spark):
        return spark.read.schema(schema).parquet(*paths).select(*cols)


def _file_reader(root: str, stored: list[tuple[str, str]], schema: pa.Schema):
    """Reads whole files; a ``stored`` column (name and source type) that a file lacks is null in its rows."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        fs, base = _filesystem(root)
        for batch in batches:
            for i, path in enumerate(batch.column("file_path").to_pylist()):
                with fs.open_input_file(f"{base}/{path}") as handle:
                    file = pq.ParquetFile(handle)
                    types = {f.name: str(f.type) for f in file.metadata.schema.to_arrow_schema()}
                    names = [name if types.get(name) == source_type else None for name, source_type in stored]
                    at = 0
                    for rows in file.iter_batches(columns=[n for n in names if n], use_threads=False):
                        n = rows.num_rows
                        facts = {c: pa.repeat(batch.column(c)[i], n) for c in batch.schema.names}
                        facts["row_index"] = pa.array(range(at, at + n), pa.int64())
                        values = [rows.column(name) if name else pa.nulls(n) for name in names]
                        columns = [*[facts[c] for c in STAGING_COLUMNS], *values]
                        yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)
                        at += n

    return read


def read_small_files(root: str, selected: DataFrame, files: DataFrame, n_bytes: int, target: T.StructType) -> DataFrame:
    """Staged rows of files that are each read whole by one task."""
    spark = files.sparkSession
    # Names and types of columns: a handful, whatever the number of files.
    stored = sorted((name, source_type) for name, source_type in selected.select("column_name", "source_type").distinct().collect()
                    if name in target.names)
    facts = files.select(*[c for c in STAGING_COLUMNS if c != "row_index"])
    kinds = [*[(c, T.LongType() if c == "row_index" else facts.schema[c].dataType) for c in STAGING_COLUMNS],
             *[(f"_{i}", read_type(source_type)) for i, (_, source_type) in enumerate(stored)]]
    schema = T.StructType([T.StructField(name, kind, True) for name, kind in kinds])
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_bytes // BYTES_PER_TASK)
    rows = facts.repartition(tasks, "file_path").mapInArrow(
        _file_reader(normalize_root(root), stored, spark.createDataFrame([], schema).toArrow().schema), schema)
    cols = []
    for field in target.fields:
        # A file stores a column in one type, so at most one of these is not null.
        found = [convert(F.col(f"_{i}"), source_type, field.dataType) for i, (name, source_type) in enumerate(stored) if name == field.name]
        cols.append((F.coalesce(*found) if found else F.lit(None).cast(field.dataType)).alias(field.name))
    return rows.select(*STAGING_COLUMNS, *cols)


def stage(spark: SparkSession, root: str, selected: DataFrame, files: DataFrame,
          target: T.StructType, schema_suffix: str = "") -> DataFrame:
    """Staged rows of ``files``: ``file_path``, ``row_index``, ``vintage``, ``DEST_SCHEMA``,
    ``file_id`` and the ``target`` columns.

    ``files`` has each file's ``length`` and path facts; ``selected`` has the kept columns of these files."""
    large = F.col("length") >= LARGE_FILE
    n_large, n_bytes = files.agg(F.count_if(large), F.coalesce(F.sum(F.when(~large, F.col("length"))), F.lit(0))).first()
    rows = read_small_files(root, selected, files.where(~large), n_bytes, target)
    p = F.col("file_path")
    for layout in layouts(selected, files.where(large)) if n_large else []:
        rows = rows.unionByName(scan_layout(spark, root, layout, target).select(
            "file_path", "row_index",
            P.vintage(p).alias("vintage"),
            P.dest_schema(p, schema_suffix).alias("DEST_SCHEMA"),
            P.file_id(p).alias("file_id"),
            *[F.col(f"`{f.name}`") for f in target.fields],
        ))
    return rows


def long_values(staged: DataFrame, columns: list[str], limit: int) -> DataFrame:
    """Per file and text column: values longer than ``limit`` code points.

    Output ``file_path``, ``column_name``, ``max_length``, ``n_values``; only columns with at
    least one over-long value appear.
    """
    if not columns:
        return staged.sparkSession.createDataFrame([], "file_path string, column_name string, max_length int, n_values bigint")
    aggs = []
    for c in columns:
        n = F.length(F.col(f"`{c}`"))
        aggs += [F.max(F.when(n > limit, n)).alias(f"m_{c}"), F.count_if(n > limit).alias(f"n_{c}")]
    per_file = staged.groupBy("file_path").agg(*aggs)
    stacked = per_file.select(
        "file_path",
        F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("max_length"), F.col(f"n_{c}").alias("n_values"))
            for c in columns
        ])).alias("s"),
    )
    return stacked.select("file_path", "s.column_name", F.col("s.max_length").cast("int").alias("max_length"),
                          F.col("s.n_values").cast("long").alias("n_values")).where(F.col("n_values") > 0)
