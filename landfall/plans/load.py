"""The incremental load: find pending files, create targets, merge each table, log each file.

One manifest plan finds the work; then each destination table is loaded with one scan of
all its pending files, one merge and one write, followed by its log rows.  The number of
Spark jobs follows the number of destination tables, never the number of files.

Restart safety: a table's write takes effect as a whole or not at all, every target row carries the
id of the file it came from (``LOAD_FILE_ID``), and log rows are written only after the write.  After
a stop between the two the files are still pending.  An insert-only load then skips files that are in
the target already.  A latest-wins load merges all keyed rows again, which gives the same table, and
skips only the null-key rows that it holds.  Only what a stopped run left is read for this, not the table.
"""

from __future__ import annotations

import datetime as _dt
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import INSERT, UPSERT, LoadConfig
from landfall.functions.paths import file_id
from landfall.operators import merge as G
from landfall.operators import schemas as S
from landfall.plans.landing import Landing
from landfall.sources import catalog as C
from landfall.sources import load_log as L

LINEAGE_COLUMN = "LOAD_FILE_ID"
ORDER_COLUMNS = ("vintage", "file_path", "row_index")


@dataclass
class TableOutcome:
    dest_schema: str
    dest_table: str
    created: bool
    seconds: float
    replaced: str | None = None  # where the version lies that this run's version follows


@dataclass
class LoadResult:
    log_rows: DataFrame      # this run's log rows
    refused: DataFrame       # refused files with their reason
    quarantined: DataFrame   # flagged (file, column) pairs left pending
    outcomes: list[TableOutcome]
    landing: Landing
    log_name: str

    def release(self) -> None:
        """Delete the run's intermediate results; its frames can no longer be computed then."""
        self.landing.release()


def _now() -> _dt.datetime:
    return _dt.datetime.now()


def _with_lineage(schema: T.StructType, lineage: bool) -> T.StructType:
    if not lineage:
        return schema
    return T.StructType(list(schema.fields) + [T.StructField(LINEAGE_COLUMN, T.StringType(), True)])


def log_entries(files: DataFrame, row_counts: DataFrame, seconds: float) -> DataFrame:
    """Load-log rows, as of now, for files of a landing that took ``seconds`` to load."""
    return files.join(row_counts.select("file_path", "n_rows"), "file_path").select(
        F.lit(_now()).cast("timestamp_ntz").alias("IMPORT_TIME"),
        F.col("vintage").alias("VINTAGE"),
        "DEST_SCHEMA", "DEST_TABLE",
        F.col("n_rows").cast("decimal(18,0)").alias("RECORDS_IMPORTED"),
        F.lit(round(seconds, 3)).cast("decimal(18,3)").alias("EXECUTION_TIME"),
        "FILE_NAME", "PARENT_DIRECTORY",
        F.col("file_path").alias("FILE_PATH"),
    )


def load_destination(landing: Landing, dest_schema: str, dest_table: str, log_name: str,
                     after_write: Callable[[str, str], None] | None = None) -> TableOutcome:
    """Merge all loadable pending files of one destination into its table, then log them."""
    spark, config = landing.spark, landing.config
    started = time.time()
    spec = config.spec(dest_table)
    definition = landing.target_schema(dest_table, dest_schema)
    created = C.register_or_create(spark, config.target_location, config.namespace, dest_schema, dest_table,
                                   _with_lineage(definition, config.lineage), config.as_of)
    name = C.qualified(config.namespace, dest_schema, dest_table)
    table = spark.table(name)
    has_lineage = LINEAGE_COLUMN in table.columns
    fields = [f for f in table.schema.fields if f.name != LINEAGE_COLUMN]
    key = list(spec.key) if spec.key else [fields[0].name]
    data_cols = [f.name for f in fields]
    files = landing.loadable.where((F.col("DEST_SCHEMA") == dest_schema) & (F.col("DEST_TABLE") == dest_table))
    written = replaced = None
    if landing.destination_rows[dest_schema, dest_table]:
        staged = landing.staged(dest_table, T.StructType(fields), dest_schema)
        # Files whose rows reached the target in a run that stopped before logging them.
        held = None if created or not has_lineage else C.unlogged_rows(spark, name) if config.use_log else table
        if held is not None and spec.mode == UPSERT:
            staged, unkeyed = G.split_null_keys(staged, key)
            applied = G.split_null_keys(held, key)[1].select(F.col(LINEAGE_COLUMN).alias("file_id")).distinct()
            staged = staged.unionByName(unkeyed.join(applied, "file_id", "left_anti"))
        elif held is not None:
            staged = staged.join(held.select(F.col(LINEAGE_COLUMN).alias("file_id")).distinct(), "file_id", "left_anti")
        if spec.mode == UPSERT and not created:
            replaced = C.location(spark, name)
        written = _merge(config, staged, table, key, data_cols, has_lineage, created, dest_schema, dest_table)
    if after_write is not None:
        after_write(dest_schema, dest_table)

    seconds = time.time() - started
    # Written only after the table's write has committed.
    L.append_log(log_entries(files, landing.row_counts, seconds), log_name)
    if written is not None:
        C.mark_logged(spark, written)
        if config.keep_versions is not None:
            C.expire_versions(spark, config.target_location, config.namespace, dest_schema, dest_table, config.keep_versions)
    return TableOutcome(dest_schema, dest_table, created, seconds, replaced)


def _merge(config: LoadConfig, staged: DataFrame, table: DataFrame, key: list[str], data_cols: list[str],
           has_lineage: bool, created: bool, dest_schema: str, dest_table: str) -> str:
    """Merge staged rows into a destination as its settings say; returns the folder of the written rows."""
    lineage = [F.col("file_id").alias(LINEAGE_COLUMN)] if has_lineage else []
    mode = config.spec(dest_table).mode
    if mode == INSERT:
        new_rows = G.insert_only(staged, key, None if created else table.select(*key))
        if has_lineage:  # from the path, which the merge needs anyway, so that ids are not shuffled too
            lineage = [file_id("file_path").alias(LINEAGE_COLUMN)]
        return C.append(new_rows.select(*[F.col(f"`{c}`") for c in data_cols], *lineage),
                        C.qualified(config.namespace, dest_schema, dest_table))
    if mode != UPSERT:
        raise ValueError(f"unknown merge mode {mode!r}")
    rows = staged.select(*ORDER_COLUMNS, *[F.col(f"`{c}`") for c in data_cols], *lineage)
    old = None if created else table.select(
        F.lit(None).cast("date").alias("vintage"), F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("bigint").alias("row_index"), *[F.col(f"`{c}`") for c in table.columns])
    return C.replace(G.upsert(rows, key, old).drop(*ORDER_COLUMNS), config.target_location, config.namespace,
                     dest_schema, dest_table, config.as_of)


def destinations(landing: Landing) -> list[tuple[str, str]]:
    """Destinations with at least one loadable pending file (a handful of names)."""
    return sorted(landing.destination_rows)


def provision_tables(landing: Landing) -> DataFrame:
    """Create every missing destination, empty, with exactly the columns of its definition.

    One row per column of each created table, as read back from the catalog, with the declared type of its
    definition.  Existing tables are left alone and give no rows.
    """
    spark, config = landing.spark, landing.config
    made = []
    for s, t in destinations(landing):
        if C.register_or_create(spark, config.target_location, config.namespace, s, t, landing.target_schema(t, s, presets=False), config.as_of):
            made += [(s, t, i, c) for i, c in enumerate(spark.table(C.qualified(config.namespace, s, t)).columns, 1)]
    created = spark.createDataFrame(made, "DEST_SCHEMA string, DEST_TABLE string, ordinal int, column_name string")
    declared = S.definition_columns(landing.selected, landing.pending).select("DEST_SCHEMA", "DEST_TABLE", "column_name", "declared_type")
    return created.join(declared, ["DEST_SCHEMA", "DEST_TABLE", "column_name"], "left").select(*created.columns, "declared_type")


def incremental_load(spark: SparkSession, config: LoadConfig,
                     after_write: Callable[[str, str], None] | None = None) -> LoadResult:
    """Load every pending file into its table, across all schemas, and log each file.

    Refused files are reported and skipped.  Files holding a text value longer than
    ``config.max_text_length`` are quarantined (not loaded, not logged) unless
    ``native_types`` is set.  A second run with nothing new loads nothing.
    ``after_write(dest_schema, dest_table)`` is called after each table's write and before
    its log rows, for monitoring (or to stop a run there).
    """
    run_start = _now()
    log_name = L.ensure_log(spark, config.target_location, config.namespace, config.log_table)
    log = L.read_log(spark, log_name)
    landing = Landing(spark, config, log)
    outcomes = [load_destination(landing, s, t, log_name, after_write) for s, t in destinations(landing)]
    files = landing.loadable.select(F.col("file_path").alias("FILE_PATH"))
    log_rows = L.read_log(spark, log_name).where(F.col("IMPORT_TIME") >= F.lit(run_start).cast("timestamp_ntz")).join(
        files, "FILE_PATH", "left_semi").select(*L.LOG_COLUMNS)
    return LoadResult(log_rows, landing.candidate_refusals, landing.quarantine, outcomes, landing, log_name)


def loaded_table(spark: SparkSession, config: LoadConfig, dest_schema: str, dest_table: str,
                 columns: list[str] | None = None) -> DataFrame:
    """A destination table with ``DEST_SCHEMA`` as a column and the lineage column dropped."""
    df = spark.table(C.qualified(config.namespace, dest_schema, dest_table))
    cols = columns or [c for c in df.columns if c != LINEAGE_COLUMN]
    return df.select(F.lit(dest_schema).alias("DEST_SCHEMA"), *[F.col(f"`{c}`") for c in cols])


def loaded_tables(spark: SparkSession, config: LoadConfig, dest_table: str, schemas: list[str],
                  columns: list[str] | None = None) -> DataFrame | None:
    """The union of one table name over several schemas, aligned by name."""
    parts = [loaded_table(spark, config, s, dest_table, columns) for s in schemas
             if C.table_exists(spark, config.namespace, s, dest_table)]
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def target_rows(spark: SparkSession, config: LoadConfig) -> DataFrame:
    """``(DEST_SCHEMA, DEST_TABLE, file_id)`` once per row of every table that this configuration's log names."""
    log = L.read_log(spark, L.ensure_log(spark, config.target_location, config.namespace, config.log_table))
    out = spark.createDataFrame([], "DEST_SCHEMA string, DEST_TABLE string, file_id string")
    for schema, table in log.select("DEST_SCHEMA", "DEST_TABLE").distinct().collect():  # a handful of names
        if C.table_exists(spark, config.namespace, schema, table):
            rows = spark.table(C.qualified(config.namespace, schema, table))
            file_id = F.col(LINEAGE_COLUMN) if LINEAGE_COLUMN in rows.columns else F.lit(None).cast("string")
            out = out.unionByName(rows.select(F.lit(schema).alias("DEST_SCHEMA"), F.lit(table).alias("DEST_TABLE"), file_id.alias("file_id")))
    return out


def run_report(spark: SparkSession, config: LoadConfig, log_rows: DataFrame) -> DataFrame:
    """Per destination with log rows: files logged, rows staged (their RECORDS_IMPORTED) and
    rows of these files in the target."""
    per = log_rows.groupBy("DEST_SCHEMA", "DEST_TABLE").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("RECORDS_IMPORTED").cast("long").alias("n_staged"))
    files = log_rows.select(file_id("FILE_PATH").alias("file_id")).distinct()
    held = target_rows(spark, config).join(files, "file_id", "left_semi").groupBy("DEST_SCHEMA", "DEST_TABLE").agg(
        F.count(F.lit(1)).alias("n_inserted"))
    return per.join(held, ["DEST_SCHEMA", "DEST_TABLE"], "left").select(
        "DEST_SCHEMA", "DEST_TABLE", "n_files", "n_staged",
        F.coalesce("n_inserted", F.lit(0)).cast("long").alias("n_inserted"))


def rerun_summary(spark: SparkSession, config: LoadConfig, rerun: LoadResult, rows_before: int) -> DataFrame:
    """One row for a run that followed a completed one: what it still found and what it added."""
    def tagged(df: DataFrame, slot: int) -> DataFrame:
        return df.select(*[F.lit(1 if i == slot else 0).alias(f"c{i}") for i in range(3)])

    counts = (tagged(rerun.landing.pending, 0).unionByName(tagged(rerun.log_rows, 1))
              .unionByName(tagged(target_rows(spark, config), 2))
              .agg(*[F.coalesce(F.sum(f"c{i}"), F.lit(0)).cast("long").alias(f"n{i}") for i in range(3)]))
    return counts.select(F.col("n0").alias("files_pending"), F.col("n1").alias("log_rows_added"),
                         (F.col("n2") - F.lit(rows_before)).cast("long").alias("rows_added"))
