"""Run settings for a load."""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

INSERT = "insert"
UPSERT = "upsert"


@dataclass(frozen=True)
class TableSpec:
    """How one destination table (by upper-cased table dir name) is loaded.

    key:          merge key columns; ``None`` takes the first kept column of the table's
                  defining file.
    mode:         ``"insert"`` keeps existing keys untouched, ``"upsert"`` lets the latest
                  delivered row of a key replace the target's rows.
    column_types: optional ``{column: Spark DDL type}`` for the target; columns not named
                  here take the type derived from the defining file.
    erasable:     ``{column: date column}`` for columns whose values can be erased for good; the
                  date tells whether a row is older than an erasure.
    """

    key: tuple[str, ...] | None = None
    mode: str = INSERT
    column_types: dict[str, str] = field(default_factory=dict)
    erasable: dict[str, str] = field(default_factory=dict)


@dataclass(frozen=True)
class LoadConfig:
    """Settings of one load run.

    root:            landing tree root (a local path, or an hdfs, s3a, gs or abfss URI).
    target_location: folder under which target tables and the load log keep their files.
    allow_list:      ``{DEST_TABLE: [column, ...]}``; names are matched with case.
    as_of:           the run date; the look-back window starts ``days_back`` days earlier.
    days_back:       ``None`` loads every vintage; ``0`` keeps vintages from ``as_of`` on.
    schema_suffix:   appended, as given, to the upper-cased schema dir.
    namespace:       prefix for catalog database names, so that independent loads can share a
                     session (for instance a staging and a production load).
    native_types:    keep booleans as booleans and strings unbounded (no 10,000-char limit).
    lineage:         store each row's file id in the target, so that a restarted run skips
                     files whose rows were written but not yet logged.
    use_log:         ``False`` ignores the load log when choosing files (a backfill).
    keep_versions:   how many versions of a latest-wins table stay readable; ``None`` keeps all.
    landed_before:   only files whose modification time is at or before this moment are seen.
    erasure_secret:  key of the digests under which erased values are remembered; it must stay the same
                     for as long as they are to stay erased.
    """

    root: str
    target_location: str
    allow_list: dict[str, list[str]]
    as_of: _dt.date
    days_back: int | None = 365
    schema_suffix: str = ""
    namespace: str = ""
    log_table: str = "ETL_PARQUET.JOB_LOG"
    tables: dict[str, TableSpec] = field(default_factory=dict)
    native_types: bool = False
    lineage: bool = True
    use_log: bool = True
    landed_before: _dt.datetime | None = None
    max_text_length: int = 10000
    keep_versions: int | None = None
    erasure_secret: str = field(default="", repr=False)

    def spec(self, table: str) -> TableSpec:
        return self.tables.get(table, TableSpec())

    def everything(self) -> LoadConfig:
        """The same settings, but with files of every vintage, whether logged or not."""
        return replace(self, days_back=None, use_log=False)
