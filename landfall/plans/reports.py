"""Tree- and log-level reports: what a landing tree holds, what a load would do, and how
the load log relates to the tree.  All are DataFrame plans over a :class:`Landing`.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators import manifest as M
from landfall.operators import schemas as S
from landfall.plans.landing import Landing
from landfall.sources import footers as FT
from landfall.sources.discovery import hidden_files_report, list_entries


def discover_files(landing: Landing) -> DataFrame:
    return landing.files.select("file_path", "n_segments")


def extract_vintage(landing: Landing) -> DataFrame:
    return M.extract_vintage(landing.files)


def route_files(landing: Landing) -> DataFrame:
    return M.route_files(landing.files, landing.allow, landing.config.schema_suffix)


def invalid_files(landing: Landing) -> DataFrame:
    return landing.invalid


def filter_lookback(landing: Landing) -> DataFrame:
    return landing.in_window.select("file_path", "vintage", "DEST_SCHEMA", "DEST_TABLE")


def lookback_skipped_files(landing: Landing, log: DataFrame) -> DataFrame:
    """Valid files older than the window: a load passes over them without notice."""
    start = M.window_start(landing.config.as_of, landing.config.days_back)
    old = landing.valid_where(F.col("vintage") < F.lit(start) if start is not None else F.lit(False))
    logged = log.select(F.col("FILE_PATH").alias("file_path")).distinct().withColumn("ever_logged", F.lit(True))
    return old.join(logged, "file_path", "left").select(
        "file_path", "vintage",
        F.datediff(F.lit(landing.config.as_of), F.col("vintage")).cast("int").alias("days_old"),
        F.coalesce("ever_logged", F.lit(False)).alias("ever_logged"),
    )


def pending_files(landing: Landing) -> DataFrame:
    return landing.pending.select("file_path", "vintage", "DEST_SCHEMA", "DEST_TABLE", "load_order")


def fingerprint_files(landing: Landing) -> DataFrame:
    return landing.pending.select("file_path", "file_id")


def load_summary(landing: Landing) -> DataFrame:
    return M.load_summary(landing.spark, landing.config.as_of, landing.config.days_back,
                          landing.in_window, landing.pending, landing.invalid)


def hidden_files(landing: Landing) -> DataFrame:
    """Entries under the root that discovery passes over, with whether each is Parquet."""
    return hidden_files_report(list_entries(landing.spark, landing.config.root), landing.config.root)


def inspect_schemas(landing: Landing) -> DataFrame:
    return FT.inspect_schemas(FT.read_footers(landing.files, landing.config.root))


def select_columns(landing: Landing) -> DataFrame:
    return landing.selected


def map_types(landing: Landing) -> DataFrame:
    return S.map_types(landing.selected)


def table_definitions(landing: Landing) -> DataFrame:
    return S.table_definitions(landing.selected, landing.pending)


def resolve_merge_key(landing: Landing, standard: dict[str, str] | None = None) -> DataFrame:
    return S.resolve_merge_key(landing.selected, landing.pending, standard)


def schema_drift(landing: Landing) -> DataFrame:
    return S.schema_drift(landing.selected, landing.pending)


def dropped_columns(landing: Landing) -> DataFrame:
    return S.dropped_columns(landing.candidate_footers.join(landing.pending.select("file_path"), "file_path", "left_semi"),
                             landing.pending, landing.allow)


def column_type_census(landing: Landing) -> DataFrame:
    return S.column_type_census(landing.selected, landing.pending)


def allow_list_coverage(landing: Landing) -> DataFrame:
    footers = landing.candidate_footers.join(landing.pending.select("file_path"), "file_path", "left_semi")
    return S.allow_list_coverage(footers, landing.pending, landing.allow)


def long_value_files(landing: Landing) -> DataFrame:
    return landing.quarantine


def file_row_counts(landing: Landing) -> DataFrame:
    return landing.row_counts


def empty_files(landing: Landing) -> DataFrame:
    return landing.row_counts.where(F.col("n_rows") == 0).select("file_path", "DEST_SCHEMA", "DEST_TABLE")


def rewritten_files(landing: Landing, log: DataFrame) -> DataFrame:
    """Logged files whose row count now differs from the count their latest log row holds."""
    latest = log.groupBy(F.col("FILE_PATH").alias("file_path")).agg(
        F.max(F.struct("IMPORT_TIME", "RECORDS_IMPORTED")).alias("l"))
    logged = landing.files.join(latest, "file_path")
    counts = FT.row_counts(FT.read_footers(logged.select("file_path"), landing.config.root))
    joined = logged.join(counts, "file_path")
    return joined.where(F.col("n_rows") != F.col("l.RECORDS_IMPORTED")).select(
        "file_path", F.col("l.RECORDS_IMPORTED").alias("logged_records"),
        F.col("n_rows").cast("long").alias("current_records"),
        (F.col("landed_at") > F.col("l.IMPORT_TIME")).alias("landed_after_log"),
    )


def orphan_log_entries(landing: Landing, log: DataFrame) -> DataFrame:
    """Logged paths that are no longer anywhere in the tree (hidden or not)."""
    entries = list_entries(landing.spark, landing.config.root).select(F.col("file_path").alias("FILE_PATH"))
    return log.join(entries, "FILE_PATH", "left_anti").groupBy("FILE_PATH").agg(
        F.count(F.lit(1)).alias("n_log_rows"), F.max("IMPORT_TIME").alias("last_import"))


def duplicate_log_entries(log: DataFrame) -> DataFrame:
    per = log.groupBy("FILE_PATH").agg(
        F.count(F.lit(1)).alias("n_log_rows"),
        F.min("IMPORT_TIME").alias("first_import"),
        F.max("IMPORT_TIME").alias("last_import"),
        F.count_distinct("RECORDS_IMPORTED").alias("n_counts"),
    )
    return per.where(F.col("n_log_rows") >= 2)


def file_landing_lag(landing: Landing) -> DataFrame:
    landed = F.to_date(F.col("landed_at"))
    return landing.valid.select("file_path", "vintage", landed.alias("landed_date"),
                                F.datediff(landed, F.col("vintage")).cast("int").alias("lag_days"))


def vintage_coverage(landing: Landing, log: DataFrame) -> DataFrame:
    logged = log.select(F.col("FILE_PATH").alias("file_path")).distinct().withColumn("logged", F.lit(1))
    tagged = landing.valid.join(logged, "file_path", "left")
    start = M.window_start(landing.config.as_of, landing.config.days_back)
    in_window = F.lit(True) if start is None else F.col("vintage") >= F.lit(start)
    per = tagged.groupBy("DEST_SCHEMA", "DEST_TABLE", "vintage").agg(
        F.count(F.lit(1)).alias("n_files"), F.count("logged").alias("n_logged"))
    return per.select("DEST_SCHEMA", "DEST_TABLE", "vintage", "n_files", "n_logged",
                      (F.col("n_files") - F.col("n_logged")).alias("n_missing"), in_window.alias("in_window"))


def loading_runs(landing: Landing, log: DataFrame | None, first_run: _dt.date, last_run: _dt.date,
                 run_time: _dt.time, days_back: int | None, quarantined: DataFrame | None = None) -> DataFrame:
    """Which nightly run loads each file (``file_path``, ``run_date``), for runs at ``run_time`` on each day of a range.

    Run D sees files landed at or before D ``run_time`` and keeps vintages on or after
    D minus ``days_back``.  A file is loaded by the first run that sees it while its
    vintage is still inside that run's window, unless the log already holds it or it is
    quarantined (which no later run changes).  So the run of each file follows from its
    landing time and vintage alone: one plan, no loop over runs.
    """
    files = landing.valid
    if log is not None:
        files = files.join(log.select(F.col("FILE_PATH").alias("file_path")), "file_path", "left_anti")
    if quarantined is not None:
        files = files.join(quarantined.select("file_path"), "file_path", "left_anti")
    # The first run at or after landing: the day of (landed_at - run_time), rounded up.
    shifted = F.col("landed_at") - F.make_dt_interval(
        F.lit(0), F.lit(run_time.hour), F.lit(run_time.minute), F.lit(run_time.second))
    first_seen = F.date_add(F.to_date(shifted - F.expr("INTERVAL 1 MICROSECOND")), 1)
    run = F.greatest(first_seen, F.lit(first_run))
    last_ok = F.date_add(F.col("vintage"), days_back) if days_back is not None else F.lit(last_run)
    return files.select("file_path", run.alias("run_date"), last_ok.alias("last_ok")).where(
        (F.col("run_date") <= F.col("last_ok")) & (F.col("run_date") <= F.lit(last_run))).drop("last_ok")


def catch_up_schedule(landing: Landing, log: DataFrame | None, first_run: _dt.date, last_run: _dt.date,
                      run_time: _dt.time, days_back: int | None,
                      quarantined: DataFrame | None = None) -> DataFrame:
    """Files and rows that each nightly run of a range loads; see `loading_runs`.

    Output: one row per run with ``n_files`` and ``n_rows`` (the rows its log records).
    """
    spark = landing.spark
    planned = loading_runs(landing, log, first_run, last_run, run_time, days_back, quarantined)
    counts = FT.row_counts(FT.read_footers(planned.select("file_path"), landing.config.root))
    per_run = planned.join(counts, "file_path").groupBy("run_date").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").cast("long").alias("n_rows"))
    days = spark.range(0, (last_run - first_run).days + 1).select(
        F.date_add(F.lit(first_run), F.col("id").cast("int")).alias("run_date"))
    return days.join(per_run, "run_date", "left").select(
        "run_date", F.coalesce("n_files", F.lit(0)).cast("long").alias("n_files"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"))


def suffix_routes(landing: Landing) -> DataFrame:
    return route_files(landing).select("file_path", "DEST_SCHEMA", "PARENT_DIRECTORY", "DEST_TABLE")


def unusual_deliveries(landing: Landing, before: int = 10) -> DataFrame:
    """Deliveries with less than half or more than twice the rows that are usual for their destination.

    A delivery is all valid files of a destination under one dated directory, any prefix included.  Usual is the
    median of the ``before`` deliveries just before it, in order of vintage and directory.  The window sorts one row
    per delivery.
    """
    counts = FT.row_counts(landing.path_ok_footers)
    folder = F.regexp_replace("file_path", "(/[^/]*){3}$", "")
    deliveries = landing.valid.join(counts, "file_path").groupBy("DEST_SCHEMA", "DEST_TABLE", folder.alias("dated_dir"), "vintage").agg(
        F.count(F.lit(1)).alias("n_files"), F.sum("n_rows").alias("n_rows"))
    earlier = Window.partitionBy("DEST_SCHEMA", "DEST_TABLE").orderBy("vintage", "dated_dir").rowsBetween(-before, -1)
    rows = F.sort_array(F.collect_list("n_rows").over(earlier))
    n = F.size("earlier")
    middle = (F.get("earlier", F.floor((n - 1) / 2).cast("int")) + F.get("earlier", F.floor(n / 2).cast("int"))) / F.lit(2.0)
    sized = deliveries.withColumn("earlier", rows).withColumn("usual_rows", middle.cast("double")).drop("earlier")
    return sized.where((F.col("n_rows") * 2 < F.col("usual_rows")) | (F.col("n_rows") > F.col("usual_rows") * 2))
