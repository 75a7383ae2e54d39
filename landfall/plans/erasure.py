"""Erasure of personal identifiers that have not been used for a long time."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landfall.config import LoadConfig
from landfall.sources import catalog as C
from landfall.sources import erasures as E


def lapsed_values(rows: DataFrame, column: str, date: str, unused_since: _dt.date) -> DataFrame:
    """Distinct non-null values of a column without any row dated on or after a day; rows without a date are no use."""
    last = rows.where(F.col(C.quote(column)).isNotNull()).groupBy(C.quote(column)).agg(F.max(C.quote(date)).alias("_last"))
    return last.where(F.coalesce(F.col("_last") < F.lit(unused_since), F.lit(True))).drop("_last")


def erase_lapsed(spark: SparkSession, config: LoadConfig, dest_schemas: list[str], dest_table: str, column: str,
                 unused_since: _dt.date) -> list[C.Version]:
    """Set a column's lapsed values to null in one table of several schemas, and in all that is loaded from now on.

    A value has lapsed if no schema has a row with it dated on or after ``unused_since``.  The table's settings must name
    the column as erasable.  Older versions of the tables still hold the values and are deleted, whatever
    ``config.keep_versions`` says.  The library deletes only what the same process wrote: versions of earlier processes
    are returned, and must be deleted by whoever keeps them.

    A job that is stopped can be run again.  No load may write to the tables meanwhile.
    """
    date = config.spec(dest_table).erasable.get(column)
    if date is None or not config.erasure_secret:
        raise ValueError(f"the settings need {column} as an erasable column of {dest_table}, and an erasure secret")
    names = {s: C.qualified(config.namespace, s, dest_table) for s in dest_schemas}
    used = None
    for name in names.values():
        rows = spark.table(name).select(C.quote(column), C.quote(date))
        used = rows if used is None else used.unionByName(rows)
    if used is None:
        return []
    E.add_erased(spark, config, dest_table, column, lapsed_values(used, column, date, unused_since).select(E.digest(config, column).alias("DIGEST")))

    left = []
    for schema, name in names.items():
        stopped = C.unlogged_rows(spark, name) is not None
        written = C.replace(E.without_erased(spark.table(name), config, dest_table), config.target_location, config.namespace,
                            schema, dest_table, config.as_of)
        if not stopped:  # else the next load looks through all rows for those of the stopped run
            C.mark_logged(spark, written)
        C.expire_versions(spark, config.target_location, config.namespace, schema, dest_table, 1)
        left += C.versions(spark, config.target_location, config.namespace, schema, dest_table)[:-1]
    return left
