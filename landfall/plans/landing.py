"""What a landing tree holds and what a load would do with it, as DataFrames.

:class:`Landing` builds every manifest-level view of one tree under one set of settings:
discovered files, their path facts, refused files, the look-back window, pending files,
footers and kept columns, and the staged rows of each destination table.  Each view is
planned once and reused; the small, reused ones are checkpointed so later plans start
from materialised metadata rather than from a new listing.
"""

from __future__ import annotations

import functools
import uuid
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from landfall.config import LoadConfig
from landfall.functions.types import target_type
from landfall.operators import manifest as M
from landfall.operators import schemas as S
from landfall.sources.catalog import Folders
from landfall.sources.discovery import discover_files, discovered, normalize_root
from landfall.sources.erasures import without_erased
from landfall.sources.footers import read_footers
from landfall.sources.scan import STAGING_COLUMNS, long_values, stage


class Landing:
    """Views of the tree at ``config.root`` under ``config``.

    ``log`` is the load log as a DataFrame (any frame with ``FILE_PATH``); ``None`` treats
    every file as never loaded.  ``only`` (a frame with root-relative
    ``file_path``, ``length`` and ``landed_at``) stands for the tree's listing, as a file stream's
    micro-batch does.
    """

    def __init__(self, spark: SparkSession, config: LoadConfig, log: DataFrame | None = None,
                 only: DataFrame | None = None):
        self.spark = spark
        self.config = config
        self.log = log if config.use_log else None
        self.only = only
        self._frames: list[str] = []
        self._copies: list[tuple[str, str | None, DataFrame]] = []
        self._flagged: dict[str, DataFrame] = {}

    def stable(self, df: DataFrame) -> DataFrame:
        """Materialise a reused plan and cut its lineage.

        The rows are written once as Parquet, under the session's checkpoint folder or else beside the
        targets, and read back: a lost executor re-reads files instead of recomputing from a listing or a
        log that has moved on.
        """
        folder = (self.spark.conf.get("spark.checkpoint.dir", None) or self.spark.sparkContext.getCheckpointDir()
                  or normalize_root(self.config.target_location))
        path = f"{folder.rstrip('/')}/landfall-frames/{uuid.uuid4().hex}"
        self._frames.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def release(self) -> None:
        """Delete what `stable` wrote for this landing; its views can no longer be computed then."""
        while self._frames:
            Folders(self.spark).delete(self._frames.pop())

    # -- files -----------------------------------------------------------------------------

    @cached_property
    def allow(self) -> DataFrame:
        return M.allow_list_frame(self.spark, self.config.allow_list)

    @cached_property
    def files(self) -> DataFrame:
        files = discover_files(self.spark, self.config.root) if self.only is None else discovered(self.only)
        if self.config.landed_before is not None:
            files = files.where(F.col("landed_at") <= F.lit(self.config.landed_before).cast("timestamp_ntz"))
        return files

    @cached_property
    def facts(self) -> DataFrame:
        return self.stable(M.path_facts(self.files, self.allow, self.config.schema_suffix))

    @cached_property
    def path_ok(self) -> DataFrame:
        return self.facts.where(F.col("path_reason").isNull())

    @cached_property
    def candidates(self) -> DataFrame:
        """Path-valid files inside the window and not in the log: the only files a load opens."""
        window = self.path_ok.where(M.in_window(self.config.as_of, self.config.days_back))
        return M.not_logged(window, self.log)

    @cached_property
    def candidate_footers(self) -> DataFrame:
        return self.stable(read_footers(self.candidates, self.config.root))

    @cached_property
    def selected(self) -> DataFrame:
        """Kept columns of the pending files."""
        return self.stable(S.select_columns(self.candidate_footers, self.candidates, self.allow))

    @cached_property
    def pending(self) -> DataFrame:
        kept = self.selected.select("file_path").distinct()
        return self.stable(M.with_load_order(self.candidates.join(kept, "file_path", "left_semi")))

    @cached_property
    def candidate_refusals(self) -> DataFrame:
        """Refused files as a load reports them: path checks, and the column check for candidates."""
        kept = self.selected.select("file_path").distinct()
        no_columns = self.candidates.join(kept, "file_path", "left_anti").select(
            "file_path", F.lit("no_columns").alias("reason"))
        return self.facts.where(F.col("path_reason").isNotNull()).select(
            "file_path", F.col("path_reason").alias("reason")).unionByName(no_columns)

    # -- whole-tree validation (reads the footers of every path-valid file) ----------------

    @cached_property
    def path_ok_footers(self) -> DataFrame:
        return self.stable(read_footers(self.path_ok, self.config.root))

    @cached_property
    def path_ok_kept(self) -> DataFrame:
        return self.stable(S.select_columns(self.path_ok_footers, self.path_ok, self.allow))

    @cached_property
    def invalid(self) -> DataFrame:
        return M.invalid_files(self.facts, self.path_ok_kept)

    @cached_property
    def valid(self) -> DataFrame:
        kept = self.path_ok_kept.select("file_path").distinct()
        return self.path_ok.join(kept, "file_path", "left_semi")

    def valid_where(self, condition: Column) -> DataFrame:
        """Valid files that meet a condition on their path facts; only their footers are read."""
        files = self.path_ok.where(condition)
        kept = S.select_columns(read_footers(files, self.config.root), files, self.allow).select("file_path").distinct()
        return files.join(kept, "file_path", "left_semi")

    @cached_property
    def in_window(self) -> DataFrame:
        if "path_ok_kept" in self.__dict__:  # all footers have been read already
            return self.valid.where(M.in_window(self.config.as_of, self.config.days_back))
        return self.valid_where(M.in_window(self.config.as_of, self.config.days_back))

    # -- tables ----------------------------------------------------------------------------

    def table_files(self, dest_table: str, dest_schema: str | None = None) -> DataFrame:
        cond = F.col("DEST_TABLE") == dest_table
        if dest_schema is not None:
            cond = cond & (F.col("DEST_SCHEMA") == dest_schema)
        return self.pending.where(cond)

    def definition(self, dest_table: str, dest_schema: str | None = None) -> list[tuple[str, str]]:
        """Kept ``(column, source type)`` of the table's defining file, in file order.

        Several schemas may feed the same table name; without ``dest_schema`` the first
        defining file over all of them decides (used only to choose staging types).
        """
        files = self.table_files(dest_table, dest_schema)
        cols = S.definition_columns(self.selected.join(files.select("file_path"), "file_path", "left_semi"), files)
        first = cols.orderBy("DEST_SCHEMA", "ordinal").collect()
        if not first:
            return []
        schema0 = first[0]["DEST_SCHEMA"]
        return [(r["column_name"], r["source_type"]) for r in first if r["DEST_SCHEMA"] == schema0]

    def target_schema(self, dest_table: str, dest_schema: str | None = None, presets: bool = True) -> T.StructType:
        """Target columns: the configured types, else those derived from the defining file.

        Without ``presets``, configured columns that the definition lacks are left out.
        """
        spec = self.config.spec(dest_table)
        definition = self.definition(dest_table, dest_schema)
        fields = []
        for name, source_type in definition:
            ddl = spec.column_types.get(name)
            dtype = T._parse_datatype_string(ddl) if ddl else target_type(source_type, self.config.native_types)
            fields.append(T.StructField(name, dtype, True))
        present = {n for n, _ in definition}
        for name, ddl in spec.column_types.items():
            if presets and name not in present:
                fields.append(T.StructField(name, T._parse_datatype_string(ddl), True))
        return T.StructType(fields)

    def raw_stage(self, dest_table: str, target: T.StructType | None = None,
                  dest_schema: str | None = None, only: DataFrame | None = None) -> DataFrame:
        """All rows of the table's pending files, or of those named in ``only``, typed to ``target``;
        nothing quarantined."""
        files = self.table_files(dest_table, dest_schema)
        if only is not None:
            files = files.join(only, "file_path", "left_semi")
        target = target or self.target_schema(dest_table, dest_schema)
        selected = self.selected.join(files.select("file_path"), "file_path", "left_semi")
        rows = stage(self.spark, self.config.root, selected, files, target, self.config.schema_suffix)
        return without_erased(rows, self.config, dest_table)

    def copied(self, dest_table: str, target: T.StructType, dest_schema: str | None = None) -> DataFrame:
        """`raw_stage` of the table's pending files, copied once from many small files into few.

        A merge and the check for long text each go through the rows several times, and opening a delivered file takes
        longer than reading its rows.
        """
        names = [*STAGING_COLUMNS, *[f.name for f in target.fields]]
        held = {}
        for table, schema, rows in self._copies:
            types = {f.name: f.dataType for f in rows.schema.fields[len(STAGING_COLUMNS):]}
            if table == dest_table and all(types.get(f.name) == f.dataType for f in target.fields):
                held.setdefault(schema, rows.select(*[F.col(f"`{c}`") for c in names]))
        if dest_schema in held:
            return held[dest_schema]
        if None in held:
            return held[None].where(F.col("DEST_SCHEMA") == dest_schema)
        if dest_schema is None and held and held.keys() >= {schema for schema, table in self.pending_destinations if table == dest_table}:
            return functools.reduce(DataFrame.unionByName, held.values())
        rows = self.stable(self.raw_stage(dest_table, target, dest_schema))
        self._copies.append((dest_table, dest_schema, rows))
        return rows.select(*[F.col(f"`{c}`") for c in names])

    @cached_property
    def pending_destinations(self) -> set[tuple[str, str]]:
        """Schema and table of every pending file (a handful of names)."""
        return {tuple(r) for r in self.pending.select("DEST_SCHEMA", "DEST_TABLE").distinct().collect()}

    @cached_property
    def kept_text(self) -> dict[str, set[str]]:
        """Kept columns stored as text, per destination table (a few names)."""
        rows = (self.selected.where(F.col("source_type").isin("string", "large_string"))
                .join(self.pending.select("file_path", "DEST_TABLE"), "file_path")
                .select("DEST_TABLE", "column_name").distinct().collect())
        out: dict[str, set[str]] = {}
        for table, column in rows:
            out.setdefault(table, set()).add(column)
        return out

    def long_values(self, dest_table: str) -> DataFrame:
        """Pending files of the table holding a kept text value over the length limit."""
        target = self.target_schema(dest_table)
        kept = self.kept_text.get(dest_table, set())
        text_cols = [f.name for f in target.fields if isinstance(f.dataType, T.StringType) and f.name in kept]
        return long_values(self.copied(dest_table, target), text_cols, self.config.max_text_length)

    def flagged(self, dest_table: str) -> DataFrame:
        """What `long_values` finds in a table, looked up once."""
        if dest_table not in self._flagged:
            self._flagged[dest_table] = self.stable(self.long_values(dest_table))
        return self._flagged[dest_table]

    @cached_property
    def quarantine(self) -> DataFrame:
        """Every flagged (file, column) over all destination tables; empty with native types.

        Only tables with a kept text column are scanned.
        """
        out = self.spark.createDataFrame([], "file_path string, column_name string, max_length int, n_values bigint")
        if not self.config.native_types:
            for table in sorted(self.kept_text):
                out = out.unionByName(self.flagged(table))
        return out

    @cached_property
    def loadable(self) -> DataFrame:
        """Pending files a load takes: all of them with native types, else the unflagged ones."""
        if self.config.native_types:
            return self.pending
        flagged = self.quarantine.select("file_path").distinct()
        return self.pending.join(flagged, "file_path", "left_anti")

    def staged(self, dest_table: str, target: T.StructType | None = None,
               dest_schema: str | None = None) -> DataFrame:
        """Rows a load merges for the table: pending, unflagged files, typed to the target."""
        target = target or self.target_schema(dest_table, dest_schema)
        rows = self.copied(dest_table, target, dest_schema)
        if self.config.native_types or dest_table not in self.kept_text:
            return rows
        flagged = self.flagged(dest_table).select("file_path").distinct()
        return rows.join(flagged, "file_path", "left_anti")

    @cached_property
    def row_counts(self) -> DataFrame:
        """Rows per loadable file, from its footer (zero-row files included)."""
        counts = self.candidate_footers.groupBy("file_path").agg(F.max("num_rows").alias("n_rows"))
        return self.loadable.join(counts, "file_path").select(
            "file_path", "DEST_SCHEMA", "DEST_TABLE", F.col("n_rows").cast("long").alias("n_rows"))

    @cached_property
    def destination_rows(self) -> dict[tuple[str, str], int]:
        """Rows to load per destination with a loadable file (a handful of names)."""
        per = self.row_counts.groupBy("DEST_SCHEMA", "DEST_TABLE").agg(F.sum("n_rows").alias("n"))
        return {(r["DEST_SCHEMA"], r["DEST_TABLE"]): r["n"] for r in per.collect()}
