"""The load log: one row per loaded file, the loader's only progress state.

The log is a Parquet table; a file's path is its identity, so a file is due while its path is
not in the log.  Rows are appended only after the file's table has been written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.catalog import quote
from landfall.sources.discovery import normalize_root

LOG_SCHEMA = T.StructType([
    T.StructField("IMPORT_TIME", T.TimestampNTZType()),
    T.StructField("VINTAGE", T.DateType()),
    T.StructField("DEST_SCHEMA", T.StringType()),
    T.StructField("DEST_TABLE", T.StringType()),
    T.StructField("RECORDS_IMPORTED", T.DecimalType(18, 0)),
    T.StructField("EXECUTION_TIME", T.DecimalType(18, 3)),
    T.StructField("FILE_NAME", T.StringType()),
    T.StructField("PARENT_DIRECTORY", T.StringType()),
    T.StructField("FILE_PATH", T.StringType()),
])

LOG_COLUMNS = [f.name for f in LOG_SCHEMA.fields]


def log_name(namespace: str, log_table: str) -> str:
    db, _, table = log_table.rpartition(".")
    return f"{quote(namespace + (db or 'default'))}.{quote(table)}"


def ensure_log(spark: SparkSession, target_location: str, namespace: str, log_table: str) -> str:
    """Create the log table if missing and return its qualified name."""
    db, _, table = log_table.rpartition(".")
    db = namespace + (db or "default")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(db)}")
    name = log_name(namespace, log_table)
    loc = f"{normalize_root(target_location)}/{db}/{table}"
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in LOG_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING parquet LOCATION '{loc}'")
    return name


def read_log(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def append_log(rows: DataFrame, name: str) -> None:
    rows.select(*LOG_COLUMNS).write.insertInto(name)


def split_log_table(log_table: str) -> tuple[str, str]:
    db, _, table = log_table.rpartition(".")
    return db or "default", table
