"""Discovery: list the Parquet files of a landing tree as a DataFrame, one row per file.

Tasks walk the tree's folders in parallel and open no file.  A file is discovered when its name
ends in exactly ``.parquet`` and no segment of its root-relative path starts with ``_`` or ``.``
(Spark's own convention for hidden files).
"""

from __future__ import annotations

import os
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.functions import paths as P

# Executors need not have this package installed: the tree walker travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCHEME = re.compile(r"^[A-Za-z][A-Za-z0-9+.-]*:")
_ENTRY = "file_path string, is_folder boolean, length bigint, mtime_us bigint"

#: Levels of folders below the root's children that are spread over all tasks.
SPREAD_LEVELS = 2


def _filesystem(root: str):
    import pyarrow.fs as pafs

    if root.startswith("file:"):
        path = root[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
        return pafs.LocalFileSystem(), path
    if "://" in root:
        try:
            return pafs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", root))  # Hadoop's names for S3
        except pa.ArrowInvalid as e:
            raise ValueError(f"cannot list {root!r}: use a local path or an hdfs, s3a, gs or abfss URI") from e
    return pafs.LocalFileSystem(), root


def normalize_root(root: str) -> str:
    """An absolute root without a trailing slash; local paths are made absolute."""
    root = root.rstrip("/") or "/"
    if not _SCHEME.match(root):
        root = os.path.abspath(root)
    return root


def _root_path_part(root: str) -> str:
    """The path part of a root URI: ``hdfs://nn/a/b`` gives ``/a/b``, ``file:/a`` gives ``/a``."""
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*://[^/]*(/.*)$", root)
    if m:
        return m.group(1)
    m = re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:(/.*)$", root)
    if m:
        return m.group(1)
    return root


def relative_path(uri: F.Column, root: str) -> F.Column:
    """Strip everything up to and including the root from a listed or scanned file URI."""
    part = _root_path_part(normalize_root(root)).rstrip("/") + "/"
    return F.substring(uri, F.instr(uri, F.lit(part)) + F.lit(len(part)), 1 << 30)


def decode_scanned_uri(uri: F.Column) -> F.Column:
    """``_metadata.file_path`` escapes spaces and brackets; turn it back into the plain path."""
    return F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """The files a load sees: ``file_path``, ``n_segments``, ``length``, ``landed_at``.

    A file is discovered when its name ends in exactly ``.parquet`` and no segment of its
    root-relative path starts with ``_`` or ``.``.  Zero-byte files are listed too (Spark's
    own file listing drops them), so that a broken delivery is refused, not ignored.
    """
    return discovered(list_entries(spark, root))


def _is_discovered() -> F.Column:
    return ~P.is_hidden("file_path") & P.segment_from_end("file_path", 1).endswith(".parquet")


def discovered(entries: DataFrame) -> DataFrame:
    """Those of the given entries that a load sees."""
    return entries.where(_is_discovered()).select(
        "file_path", P.n_segments("file_path").alias("n_segments"), "length", "landed_at")


def hidden_files_report(entries: DataFrame, root: str) -> DataFrame:
    """Which of the entries under ``root`` discovery passes over, why, and whether they are Parquet
    files (``has_layout``); only these are opened.

    reason: ``hidden`` (a segment starts with '_' or '.'), ``suffix`` (ends in '.parquet' in
    another case), else ``not_parquet``.
    """
    name = P.segment_from_end("file_path", 1)
    reason = (
        F.when(P.is_hidden("file_path"), F.lit("hidden"))
        .when(F.lower(name).endswith(".parquet"), F.lit("suffix"))
        .otherwise(F.lit("not_parquet"))
    )
    passed_over = with_layout_flag(entries.where(~_is_discovered()), root)
    return passed_over.select("file_path", reason.alias("reason"), "has_layout")


def _folder_lister(root: str, recursive: bool):
    def run(batches):
        import pyarrow.compute as pc
        import pyarrow.fs as pafs

        fs, base = _filesystem(root)
        for batch in batches:
            yield batch.filter(pc.invert(batch.column("is_folder")))
            for folder in batch.filter(batch.column("is_folder")).column("file_path").to_pylist():
                found = fs.get_file_info(pafs.FileSelector(f"{base}/{folder}", recursive=recursive))
                rows = _entry_rows(found, base, files_only=recursive)
                yield pa.RecordBatch.from_pylist(rows, schema=batch.schema)

    return run


def _entry_rows(found: list, base: str, files_only: bool = False) -> list[dict]:
    import pyarrow.fs as pafs

    kinds = (pafs.FileType.File,) if files_only else (pafs.FileType.File, pafs.FileType.Directory)
    return [{"file_path": i.path[len(base.rstrip("/")) + 1:], "is_folder": i.type == pafs.FileType.Directory, "length": i.size,
             "mtime_us": None if i.mtime_ns is None else i.mtime_ns // 1000} for i in found if i.type in kinds]


def list_entries(spark: SparkSession, root: str) -> DataFrame:
    """Every file under ``root``, hidden or not: ``file_path`` (root-relative), ``length`` and
    ``landed_at`` (modification time, UTC).  No file is opened.

    Spark's own listing skips hidden names, so this walk uses the file system directly.  The
    driver lists only the root's direct children.  The folders of each of the next
    ``SPREAD_LEVELS`` levels are spread over all tasks again, so that one large top-level folder
    is walked by many tasks; what lies deeper is walked by the task that holds its folder.
    """
    import pyarrow.fs as pafs

    root = normalize_root(root)
    fs, base = _filesystem(root)
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    top = _entry_rows(fs.get_file_info(pafs.FileSelector(base, allow_not_found=True)), base)
    listed = spark.createDataFrame(top, _ENTRY)
    for level in range(SPREAD_LEVELS + 1):
        listed = listed.repartition(n, "file_path").mapInArrow(_folder_lister(root, level == SPREAD_LEVELS), _ENTRY)
    return listed.select("file_path", "length", P.micros_to_ntz(F.col("mtime_us")).alias("landed_at"))


def with_layout_flag(entries: DataFrame, root: str) -> DataFrame:
    """Add ``has_layout``: whether a file ends as Parquet files do.  Opens every given file."""
    root = normalize_root(root)

    @F.arrow_udf("boolean")
    def is_parquet(paths: pa.Array) -> pa.Array:
        fs, base = _filesystem(root)
        flags = []
        for path in paths.to_pylist():
            with fs.open_input_file(f"{base}/{path}") as f:
                size = f.size()
                f.seek(max(size - 4, 0))
                flags.append(size >= 12 and f.read(4) == b"PAR1")
        return pa.array(flags, pa.bool_())

    return entries.withColumn("has_layout", is_parquet("file_path"))
