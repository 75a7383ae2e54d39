"""Schema operators: which footer columns a load keeps, their types, and each table's definition."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.functions.types import declared_type_col


def select_columns(footers: DataFrame, files: DataFrame, allow: DataFrame) -> DataFrame:
    """Footer columns allow-listed for the file's table, matched with case, in file order.

    ``files`` maps ``file_path`` to ``DEST_TABLE``.  Output: ``file_path``, ``kept_ordinal``
    (from 1, file order), ``column_name``, ``source_type``.
    """
    allowed = allow.select(F.col("dest_table").alias("DEST_TABLE"), "column_name")
    kept = (
        footers.join(files.select("file_path", "DEST_TABLE"), "file_path")
        # The allow-list is configuration-sized; broadcasting it is bounded.
        .join(F.broadcast(allowed), ["DEST_TABLE", "column_name"], "left_semi")
    )
    return kept.select(
        "file_path",
        F.row_number().over(Window.partitionBy("file_path").orderBy("ordinal")).cast("int").alias("kept_ordinal"),
        "column_name",
        "source_type",
    )


def dropped_columns(footers: DataFrame, files: DataFrame, allow: DataFrame) -> DataFrame:
    """Footer columns a load drops; ``case`` when only the letter case differs from a listed name."""
    allowed = allow.select(F.col("dest_table").alias("DEST_TABLE"), "column_name")
    upper_allowed = allowed.select("DEST_TABLE", F.upper("column_name").alias("upper_name")).distinct()
    cols = footers.join(files.select("file_path", "DEST_TABLE"), "file_path")
    dropped = cols.join(F.broadcast(allowed), ["DEST_TABLE", "column_name"], "left_anti")
    near = dropped.join(
        F.broadcast(upper_allowed.withColumn("near", F.lit(True))),
        (dropped["DEST_TABLE"] == upper_allowed["DEST_TABLE"]) & (F.upper(dropped["column_name"]) == upper_allowed["upper_name"]),
        "left",
    )
    return near.select(
        dropped["file_path"], dropped["column_name"], dropped["source_type"],
        F.when(F.col("near"), F.lit("case")).otherwise(F.lit("not_listed")).alias("reason"),
    )


def map_types(selected: DataFrame) -> DataFrame:
    """Each kept source type with the type the loader declares for it."""
    return selected.groupBy("source_type").agg(F.count(F.lit(1)).alias("n_columns")).select(
        "source_type", declared_type_col(F.col("source_type")).alias("target_type"), "n_columns"
    )


def defining_files(files: DataFrame) -> DataFrame:
    """Per destination, its first file in file order (vintage, then path as binary)."""
    first = files.groupBy("DEST_SCHEMA", "DEST_TABLE").agg(F.min(F.struct("vintage", "file_path")).alias("first"))
    return first.select("DEST_SCHEMA", "DEST_TABLE", F.col("first.file_path").alias("defining_file"))


def table_definitions(selected: DataFrame, files: DataFrame) -> DataFrame:
    """One ``NAME TYPE,NAME TYPE`` definition per destination, from its defining file."""
    defining = defining_files(files)
    cols = selected.join(defining.withColumnRenamed("defining_file", "file_path"), "file_path")
    item = F.struct("kept_ordinal", F.concat_ws(" ", "column_name", declared_type_col(F.col("source_type"))).alias("d"))
    return cols.groupBy("DEST_SCHEMA", "DEST_TABLE", F.col("file_path").alias("defining_file")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(item)), lambda x: x["d"]), ",").alias("definition"),
        F.count(F.lit(1)).cast("int").alias("n_columns"),
    )


def definition_columns(selected: DataFrame, files: DataFrame) -> DataFrame:
    """The defining file's kept columns per destination: ordinal, name, source and declared type."""
    defining = defining_files(files)
    cols = selected.join(defining.withColumnRenamed("defining_file", "file_path"), "file_path")
    return cols.select(
        "DEST_SCHEMA", "DEST_TABLE", F.col("file_path").alias("defining_file"),
        F.col("kept_ordinal").alias("ordinal"), "column_name", "source_type",
        declared_type_col(F.col("source_type")).alias("declared_type"),
    )


def resolve_merge_key(selected: DataFrame, files: DataFrame, standard: dict[str, str] | None = None) -> DataFrame:
    """Default merge key per destination: the first kept column of its defining file."""
    cols = definition_columns(selected, files).where(F.col("ordinal") == 1)
    standard = standard or {}
    is_std = F.lit(False)
    for table, key in standard.items():
        is_std = F.when((F.col("DEST_TABLE") == table), F.col("key_column") == F.lit(key)).otherwise(is_std)
    return cols.select("DEST_SCHEMA", "DEST_TABLE", F.col("column_name").alias("key_column")).withColumn(
        "is_standard", is_std
    )


def schema_drift(selected: DataFrame, files: DataFrame) -> DataFrame:
    """Per file, columns missing from it, extra in it, or typed differently than in its definition."""
    table_cols = definition_columns(selected, files).select(
        "DEST_SCHEMA", "DEST_TABLE", "column_name", F.col("source_type").alias("table_type")
    )
    file_cols = selected.join(files.select("file_path", "DEST_SCHEMA", "DEST_TABLE"), "file_path").select(
        "file_path", "DEST_SCHEMA", "DEST_TABLE", "column_name", F.col("source_type").alias("file_type")
    )
    expected = files.select("file_path", "DEST_SCHEMA", "DEST_TABLE").join(table_cols, ["DEST_SCHEMA", "DEST_TABLE"])
    both = expected.join(file_cols, ["file_path", "DEST_SCHEMA", "DEST_TABLE", "column_name"], "full_outer")
    issue = (
        F.when(F.col("file_type").isNull(), F.lit("missing"))
        .when(F.col("table_type").isNull(), F.lit("extra"))
        .when(F.col("table_type") != F.col("file_type"), F.lit("type"))
    )
    return both.select("file_path", "column_name", issue.alias("issue"), "table_type", "file_type").where(
        F.col("issue").isNotNull()
    )


def column_type_census(selected: DataFrame, files: DataFrame) -> DataFrame:
    return (
        selected.join(files.select("file_path", "DEST_SCHEMA", "DEST_TABLE"), "file_path")
        .groupBy("DEST_SCHEMA", "DEST_TABLE", "column_name", "source_type")
        .agg(F.count_distinct("file_path").alias("n_files"))
    )


def allow_list_coverage(footers: DataFrame, files: DataFrame, allow: DataFrame) -> DataFrame:
    """For each destination and allow-listed column: files carrying it by exact name, and not."""
    dests = files.groupBy("DEST_SCHEMA", "DEST_TABLE").agg(F.count(F.lit(1)).alias("n_files"))
    listed = allow.select(F.col("dest_table").alias("DEST_TABLE"), "column_name")
    grid = dests.join(F.broadcast(listed), "DEST_TABLE")
    carried = (
        footers.join(files.select("file_path", "DEST_SCHEMA", "DEST_TABLE"), "file_path")
        .join(F.broadcast(listed), ["DEST_TABLE", "column_name"], "left_semi")
        .groupBy("DEST_SCHEMA", "DEST_TABLE", "column_name")
        .agg(F.count_distinct("file_path").alias("n_with"))
    )
    out = grid.join(carried, ["DEST_SCHEMA", "DEST_TABLE", "column_name"], "left")
    n_with = F.coalesce("n_with", F.lit(0)).cast("long")
    return out.select(
        "DEST_SCHEMA", "DEST_TABLE", "column_name", F.col("n_files").cast("long").alias("n_files"),
        n_with.alias("n_with"), (F.col("n_files") - n_with).cast("long").alias("n_without"),
    )
