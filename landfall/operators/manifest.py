"""The file manifest: what each discovered file is, whether it is valid, and whether it is due.

All functions are ``DataFrame -> DataFrame``; nothing here reads data rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from landfall.functions import paths as P

REASONS = ("too_shallow", "no_date", "bad_date", "unknown_table", "no_columns")


def allow_list_frame(spark: SparkSession, allow_list: dict[str, list[str]]) -> DataFrame:
    """The allow-list as rows ``(dest_table, column_name)``; a configuration-sized table."""
    rows = [(t, c) for t, cols in sorted(allow_list.items()) for c in cols]
    return spark.createDataFrame(rows, "dest_table string, column_name string")


def extract_vintage(files: DataFrame) -> DataFrame:
    return files.select(
        "file_path",
        P.dated_dir("file_path").alias("dated_dir"),
        P.vintage_text("file_path").alias("vintage_text"),
        P.vintage("file_path").alias("vintage"),
    )


def route_files(files: DataFrame, allow: DataFrame, schema_suffix: str = "") -> DataFrame:
    """Destination names of each file with at least four segments, and whether its table is listed."""
    tables = allow.select(F.col("dest_table").alias("DEST_TABLE")).distinct().withColumn("allow_listed", F.lit(True))
    routed = files.where(P.n_segments("file_path") >= 4).select(
        "file_path",
        P.dest_schema("file_path", schema_suffix).alias("DEST_SCHEMA"),
        P.dest_table("file_path").alias("DEST_TABLE"),
        P.file_name("file_path").alias("FILE_NAME"),
        P.parent_directory("file_path").alias("PARENT_DIRECTORY"),
    )
    # The allow-list is configuration (a few dozen rows), so broadcasting it is bounded.
    return routed.join(F.broadcast(tables), "DEST_TABLE", "left").select(
        "file_path", "DEST_SCHEMA", "DEST_TABLE", "FILE_NAME", "PARENT_DIRECTORY",
        F.coalesce("allow_listed", F.lit(False)).alias("allow_listed"),
    )


def path_facts(files: DataFrame, allow: DataFrame, schema_suffix: str = "") -> DataFrame:
    """Everything the path says about a file, plus ``path_reason``: the first path check it fails.

    Keeps every input column.  ``path_reason`` is null for files that pass the path checks
    (the column check needs footers; see :func:`invalid_files`).
    """
    tables = allow.select(F.col("dest_table").alias("DEST_TABLE")).distinct().withColumn("allow_listed", F.lit(True))
    p = F.col("file_path")
    facts = files.select(
        "*",
        P.dated_dir(p).alias("dated_dir"),
        P.vintage_text(p).alias("vintage_text"),
        P.vintage(p).alias("vintage"),
        P.dest_schema(p, schema_suffix).alias("DEST_SCHEMA"),
        P.dest_table(p).alias("DEST_TABLE"),
        P.file_name(p).alias("FILE_NAME"),
        P.parent_directory(p).alias("PARENT_DIRECTORY"),
        P.file_id(p).alias("file_id"),
    )
    facts = facts.join(F.broadcast(tables), "DEST_TABLE", "left")
    reason = (
        F.when(F.col("n_segments") < 4, F.lit("too_shallow"))
        .when(F.col("vintage_text").isNull(), F.lit("no_date"))
        .when(F.col("vintage").isNull(), F.lit("bad_date"))
        .when(F.col("allow_listed").isNull(), F.lit("unknown_table"))
    )
    return facts.withColumn("path_reason", reason).withColumn("allow_listed", F.coalesce("allow_listed", F.lit(False)))


def files_with_kept_columns(selected: DataFrame) -> DataFrame:
    return selected.select("file_path").distinct()


def invalid_files(facts: DataFrame, selected: DataFrame) -> DataFrame:
    """The first failing check per refused file.

    ``selected`` holds the kept columns of files that passed the path checks; a file that
    passed them but keeps no column fails as ``no_columns``.
    """
    kept = files_with_kept_columns(selected).withColumn("has_kept", F.lit(True))
    joined = facts.join(kept, "file_path", "left")
    reason = F.coalesce(
        F.col("path_reason"),
        F.when(F.col("has_kept").isNull(), F.lit("no_columns")),
    )
    return joined.select("file_path", reason.alias("reason")).where(F.col("reason").isNotNull())


def window_start(as_of: _dt.date, days_back: int | None) -> _dt.date | None:
    return None if days_back is None else as_of - _dt.timedelta(days=days_back)


def in_window(as_of: _dt.date, days_back: int | None) -> Column:
    start = window_start(as_of, days_back)
    if start is None:
        return F.lit(True)
    return F.col("vintage") >= F.lit(start)


def not_logged(files: DataFrame, log: DataFrame | None) -> DataFrame:
    """Files whose path equals no logged ``FILE_PATH``, byte for byte."""
    if log is None:
        return files
    logged = log.select(F.col("FILE_PATH").alias("file_path"))
    return files.join(logged, "file_path", "left_anti")


def with_load_order(files: DataFrame) -> DataFrame:
    """Number files from 1 in file order: vintage, then path as a binary string.

    Computed per vintage (a window partitioned by day) plus the count of files of earlier
    days, so no single task ever sees the whole manifest.
    """
    per_day = files.groupBy("vintage").agg(F.count(F.lit(1)).alias("n_day"))
    # One row per distinct delivery day: small by construction.
    offsets = per_day.select(
        "vintage",
        (F.sum("n_day").over(Window.orderBy("vintage").rowsBetween(Window.unboundedPreceding, -1))).alias("offset"),
    )
    ranked = files.withColumn(
        "rank_in_day", F.row_number().over(Window.partitionBy("vintage").orderBy("file_path"))
    )
    return ranked.join(F.broadcast(offsets), "vintage").withColumn(
        "load_order", (F.coalesce("offset", F.lit(0)) + F.col("rank_in_day")).cast("long")
    ).drop("offset", "rank_in_day")


def load_summary(spark: SparkSession, as_of: _dt.date, days_back: int | None,
                 in_window_files: DataFrame, pending: DataFrame, invalid: DataFrame) -> DataFrame:
    start = window_start(as_of, days_back)
    def tagged(df: DataFrame, slot: int) -> DataFrame:
        return df.select(*[F.lit(1 if i == slot else 0).alias(f"c{i}") for i in range(3)])

    counts = (
        tagged(in_window_files, 0).unionByName(tagged(pending, 1)).unionByName(tagged(invalid, 2))
        .agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("long").alias(n)
               for i, n in enumerate(("files_in_window", "files_pending", "files_invalid"))])
    )
    start_col = F.lit(start).cast("date")
    return counts.select(
        start_col.alias("window_start"),
        F.date_format(start_col, "MMMM-dd, yyyy").alias("window_start_text"),
        "files_in_window", "files_pending", "files_invalid",
    )
