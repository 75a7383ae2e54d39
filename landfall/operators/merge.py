"""Merges of staged rows into keyed targets, expressed as aggregations and joins.

File order is (vintage, file_path as binary); within a file, row order is ``row_index``.

* insert-only: a file inserts its rows whose key is not yet in the target, so each non-null
  key keeps all rows of the earliest file holding it.  Existing keys are never changed.
* latest-wins (upsert): for each non-null key the single last row replaces the target's rows.

Rows with a null key (any key part null) never match and are always inserted.

Winners are chosen with partial (map-side) aggregations and applied with an equi-join on
``(key, file_path)``, so a key that sits on a large share of all rows is combined before the
shuffle and spread over files rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _key_not_null(key: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in key:
        cond = cond & F.col(k).isNotNull()
    return cond


def split_null_keys(staged: DataFrame, key: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    keyed = _key_not_null(key)
    return staged.where(keyed), staged.where(~keyed)


def key_files(staged: DataFrame, key: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """One row per (group, key, file) with the number of rows; combined map-side."""
    keyed, _ = split_null_keys(staged, key)
    return keyed.groupBy(*group, *key, "vintage", "file_path").agg(F.count(F.lit(1)).alias("n_rows"))


def first_file_wins(staged: DataFrame, key: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """Per (group, non-null key): the earliest file holding it, its rows there, and all files."""
    kf = key_files(staged, key, group)
    agg = kf.groupBy(*group, *key).agg(
        F.min(F.struct("vintage", "file_path", "n_rows")).alias("w"),
        F.count(F.lit(1)).alias("n_files"),
    )
    return agg.select(
        *group, *key,
        F.col("w.file_path").alias("winning_file"),
        F.col("w.n_rows").alias("n_rows"),
        "n_files",
    )


def insert_only(staged: DataFrame, key: Sequence[str], existing_keys: DataFrame | None = None,
                group: Sequence[str] = ()) -> DataFrame:
    """Rows an insert-only merge adds to a target holding ``existing_keys``.

    ``existing_keys`` has the key columns (and ``group`` columns), repeats allowed.
    """
    keyed, null_keyed = split_null_keys(staged, key)
    winners = (
        keyed.groupBy(*group, *key)
        .agg(F.min(F.struct("vintage", "file_path")).alias("w"))
        .select(*group, *key, F.col("w.file_path").alias("file_path"))
    )
    if existing_keys is not None:
        winners = winners.join(existing_keys.select(*group, *key).where(_key_not_null(key)), [*group, *key], "left_anti")
    survivors = keyed.join(winners, [*group, *key, "file_path"], "left_semi")
    return survivors.unionByName(null_keyed)


def latest_rows(staged: DataFrame, key: Sequence[str], group: Sequence[str] = ()) -> DataFrame:
    """The last row per (group, non-null key) in (vintage, file_path, row_index) order."""
    keyed, _ = split_null_keys(staged, key)
    values = [c for c in staged.columns if c not in (*group, *key)]
    latest = keyed.groupBy(*group, *key).agg(
        F.max_by(F.struct(*[F.col(f"`{c}`") for c in values]), F.struct("vintage", "file_path", "row_index")).alias("r")
    )
    return latest.select(*group, *key, *[F.col(f"r.`{c}`").alias(c) for c in values])


def upsert(staged: DataFrame, key: Sequence[str], target: DataFrame | None = None,
           group: Sequence[str] = ()) -> DataFrame:
    """The whole new target of a latest-wins merge: untouched old rows, latest rows, null-key rows.

    ``target`` must have the same columns as ``staged`` minus the staging-only ones; the result
    has the target's columns (or the staged columns when there is no target).
    """
    _, null_keyed = split_null_keys(staged, key)
    latest = latest_rows(staged, key, group)
    if target is None:
        return latest.unionByName(null_keyed)
    cols = target.columns
    kept_old = target.join(latest.select(*group, *key), [*group, *key], "left_anti")
    return kept_old.select(*cols).unionByName(latest.select(*cols)).unionByName(null_keyed.select(*cols))


def changed_rows(before: DataFrame, after: DataFrame, key: Sequence[str]) -> DataFrame:
    """Rows of ``after`` whose key ``before`` lacks (`insert`) or holds with other values (`update`).

    Both have the same columns and at most one row per key; rows with a null key are passed over, and nulls count
    as equal.  Output: the key, ``change``, ``changed_columns`` (in alphabetical order; empty for inserts), and the
    other columns as the structs ``before`` (null for inserts) and ``after``.
    """
    values = sorted(c for c in after.columns if c not in key)
    whole = lambda df, name: split_null_keys(df, key)[0].select(*key, F.struct(*[F.col(f"`{c}`") for c in values]).alias(name))
    pairs = whole(after, "after").join(whole(before, "before"), list(key), "left")
    differ = F.array_compact(F.array(*[F.when(~F.col("before")[c].eqNullSafe(F.col("after")[c]), F.lit(c)) for c in values]))
    is_new = F.col("before").isNull()
    return pairs.select(
        *key, F.when(is_new, "insert").otherwise("update").alias("change"),
        F.when(is_new, F.array().cast("array<string>")).otherwise(differ).alias("changed_columns"), "before", "after",
    ).where((F.col("change") == "insert") | (F.size("changed_columns") > 0))
