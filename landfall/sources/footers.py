"""Footer inspection: each file's stored columns and row count, read on executors.

Only the Parquet footer is read (PyArrow's metadata reader), never a data page, so the cost
per file does not depend on its size.  The file list is spread over tasks, so a tree of
millions of files is inspected in parallel.
"""

from __future__ import annotations

from collections.abc import Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.sources.discovery import _filesystem, normalize_root

# Executors need not have this package installed: the footer reader travels by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FOOTER_SCHEMA = "file_path string, ordinal int, column_name string, source_type string, num_rows bigint"


def _footer_reader(root: str):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        fs, base = _filesystem(root)
        for batch in batches:
            out = {"file_path": [], "ordinal": [], "column_name": [], "source_type": [], "num_rows": []}
            for rel in batch.column("file_path").to_pylist():
                with fs.open_input_file(f"{base}/{rel}") as handle:
                    size = handle.size()
                    if size < 12:
                        # Not a Parquet file (e.g. zero bytes): it has no columns.
                        continue
                    handle.seek(size - 4)
                    if handle.read(4) != b"PAR1":
                        continue
                    try:
                        meta = pq.ParquetFile(handle).metadata
                    except pa.ArrowInvalid:  # a damaged footer: no columns either, so the file is refused
                        continue
                    schema = meta.schema.to_arrow_schema()
                    for i, fld in enumerate(schema):
                        out["file_path"].append(rel)
                        out["ordinal"].append(i + 1)
                        out["column_name"].append(fld.name)
                        out["source_type"].append(str(fld.type))
                        out["num_rows"].append(meta.num_rows)
            yield pa.RecordBatch.from_pydict(
                out,
                schema=pa.schema([
                    ("file_path", pa.string()), ("ordinal", pa.int32()), ("column_name", pa.string()),
                    ("source_type", pa.string()), ("num_rows", pa.int64()),
                ]),
            )

    return read


def read_footers(files: DataFrame, root: str) -> DataFrame:
    """One row per file and stored column, in stored order.

    ``files`` needs ``file_path`` (root-relative).  Output columns: ``file_path``, ``ordinal``
    (from 1), ``column_name`` (stored case), ``source_type`` (Arrow type name), ``num_rows``.
    """
    root = normalize_root(root)
    paths = files.select("file_path")
    # Spread the file list so that footers are read by many tasks at once; the list is
    # metadata only, a few bytes per file.
    n = max(1, int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    paths = paths.repartition(n, "file_path")
    return paths.mapInArrow(_footer_reader(root), FOOTER_SCHEMA)


def inspect_schemas(footers: DataFrame) -> DataFrame:
    return footers.select("file_path", "ordinal", "column_name", "source_type")


def row_counts(footers: DataFrame) -> DataFrame:
    """Rows per file, from the footer; zero-row files are included."""
    return footers.groupBy("file_path").agg(F.max("num_rows").alias("n_rows"))
