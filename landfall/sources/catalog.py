"""Catalog targets: one Parquet table per destination, with an explicit location.

A table's versions lie at ``<target_location>/<db>/<table>/v<number>-<run date>``, and each write adds
one folder of rows to a version.  The folder is written under a hidden name and renamed once it is
complete, so a write that stops halfway adds nothing.  An insert-only load adds a folder to the current
version.  A latest-wins load writes the whole new table to the next version and then points the table at
it: readers see the old version until the new one is complete, and can still read it afterwards.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from landfall.sources.discovery import normalize_root

_VERSION = re.compile(r"^v(\d+)-(\d{8})$")
_ROWS = "rows-"
_LOGGED = "_LOGGED"

#: Version folders that this process has written; only these are ever deleted.
_written: set[str] = set()


@dataclass(frozen=True)
class Version:
    """One complete state of a table and the date of the run that began it."""

    number: int
    run_date: _dt.date
    path: str


def quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def database_name(namespace: str, dest_schema: str) -> str:
    return f"{namespace}{dest_schema}"


def qualified(namespace: str, dest_schema: str, dest_table: str) -> str:
    return f"{quote(database_name(namespace, dest_schema))}.{quote(dest_table)}"


def table_base(target_location: str, namespace: str, dest_schema: str, dest_table: str) -> str:
    return f"{normalize_root(target_location)}/{database_name(namespace, dest_schema)}/{dest_table}"


class Folders:
    """The few file-system calls that Spark's DataFrame API lacks, on any file system Spark can reach."""

    def __init__(self, spark: SparkSession):
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _at(self, path: str):
        p = self._path(path)
        return p.getFileSystem(self._conf), p

    def names(self, path: str) -> list[str]:
        fs, p = self._at(path)
        return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []

    def rename(self, path: str, new: str) -> None:
        fs, p = self._at(path)
        if not fs.rename(p, self._path(new)):
            raise OSError(f"could not rename {path} to {new}")

    def touch(self, path: str) -> None:
        fs, p = self._at(path)
        fs.create(p, True).close()

    def data_files(self, path: str) -> list[int]:
        """Sizes of the visible files in a folder."""
        fs, p = self._at(path)
        return [s.getLen() for s in fs.listStatus(p) if s.isFile() and s.getPath().getName()[0] not in "_."]

    def delete(self, path: str) -> None:
        fs, p = self._at(path)
        fs.delete(p, True)


def _row_folders(folders: Folders, version: str) -> list[str]:
    return [f"{version}/{n}" for n in folders.names(version) if n.startswith(_ROWS)]


def _all_versions(folders: Folders, base: str) -> list[Version]:
    """Versions found on storage, complete or not, oldest first."""
    found = [(m, n) for n in folders.names(base) if (m := _VERSION.match(n))]
    return sorted((Version(int(m[1]), _dt.datetime.strptime(m[2], "%Y%m%d").date(), f"{base}/{n}") for m, n in found), key=lambda v: v.number)


def versions(spark: SparkSession, target_location: str, namespace: str, dest_schema: str, dest_table: str) -> list[Version]:
    """The complete versions of a table that are still on storage, oldest first."""
    folders = Folders(spark)
    return [v for v in _all_versions(folders, table_base(target_location, namespace, dest_schema, dest_table)) if _row_folders(folders, v.path)]


def read_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The rows of a version, or of one folder of it."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def expire_versions(spark: SparkSession, target_location: str, namespace: str, dest_schema: str, dest_table: str, keep: int) -> list[Version]:
    """Delete all but the newest ``keep`` versions and return the deleted ones.

    Only versions that this process has written are deleted; those of earlier processes stay.
    """
    if keep < 1:
        raise ValueError("a table needs at least its current version")
    old = [v for v in versions(spark, target_location, namespace, dest_schema, dest_table)[:-keep] if v.path in _written]
    for version in old:
        Folders(spark).delete(version.path)
        _written.discard(version.path)
    return old


def table_exists(spark: SparkSession, namespace: str, dest_schema: str, dest_table: str) -> bool:
    return spark.catalog.tableExists(f"{quote(database_name(namespace, dest_schema))}.{quote(dest_table)}")


def location(spark: SparkSession, name: str) -> str:
    """Where the table's current version lies."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"]


def register_or_create(spark: SparkSession, target_location: str, namespace: str, dest_schema: str,
                       dest_table: str, schema: T.StructType, run_date: _dt.date) -> bool:
    """Make sure the destination exists; return True when it was created now (empty).

    An existing catalog table is never altered.  A table missing from the catalog but present on storage
    is registered at its latest complete version with its stored columns.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quote(database_name(namespace, dest_schema))}")
    if table_exists(spark, namespace, dest_schema, dest_table):
        return False
    stored = versions(spark, target_location, namespace, dest_schema, dest_table)
    if stored:
        path = stored[-1].path
        schema = spark.read.option("recursiveFileLookup", "true").parquet(path).schema
    else:
        path = _next_version(spark, table_base(target_location, namespace, dest_schema, dest_table), run_date)
        _written.add(path)
    cols = ", ".join(f"{quote(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified(namespace, dest_schema, dest_table)} ({cols}) USING parquet "
              f"OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'")
    return not stored


def _next_version(spark: SparkSession, base: str, run_date: _dt.date) -> str:
    taken = _all_versions(Folders(spark), base)
    return f"{base}/v{taken[-1].number + 1 if taken else 1:06d}-{run_date:%Y%m%d}"


def _add_rows(df: DataFrame, name: str, version: str) -> str:
    """Write a folder of rows, aligned to the table's columns by name: all of them or, if the write stops, none."""
    spark = df.sparkSession
    rows = f"{_ROWS}{uuid.uuid4().hex}"
    df.select(*[quote(c) for c in spark.table(name).columns]).write.parquet(f"{version}/_{rows}")
    Folders(spark).rename(f"{version}/_{rows}", f"{version}/{rows}")
    return f"{version}/{rows}"


def append(df: DataFrame, name: str) -> str:
    """Add rows to the table's current version; returns their folder."""
    rows = _add_rows(df, name, location(df.sparkSession, name))
    df.sparkSession.catalog.refreshTable(name)
    return rows


def replace(df: DataFrame, target_location: str, namespace: str, dest_schema: str, dest_table: str, run_date: _dt.date) -> str:
    """Write ``df`` as the table's next version, then point the table at it; returns the folder of its rows."""
    spark = df.sparkSession
    name = qualified(namespace, dest_schema, dest_table)
    version = _next_version(spark, table_base(target_location, namespace, dest_schema, dest_table), run_date)
    _written.add(version)
    rows = _add_rows(df, name, version)
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{version}'")
    spark.catalog.refreshTable(name)
    return rows


def mark_logged(spark: SparkSession, rows: str) -> None:
    """Note that the load log holds all files whose rows lie in a folder."""
    Folders(spark).touch(f"{rows}/{_LOGGED}")


def unlogged_rows(spark: SparkSession, name: str) -> DataFrame | None:
    """Rows of the current version that a stopped run wrote before it could log their files; usually none."""
    folders = Folders(spark)
    open_ = [f for f in _row_folders(folders, location(spark, name)) if _LOGGED not in folders.names(f)]
    return spark.read.schema(spark.table(name).schema).parquet(*open_) if open_ else None


def data_files(spark: SparkSession, name: str) -> list[int]:
    """Sizes of the data files of the table's current version."""
    folders = Folders(spark)
    return [size for f in _row_folders(folders, location(spark, name)) for size in folders.data_files(f)]
