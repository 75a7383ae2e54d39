"""Reports over staged rows: how deliveries overlap, repeat and correct each other.

Staged rows carry ``file_path``, ``row_index``, ``vintage`` and ``DEST_SCHEMA`` next to the
table's columns.  File order is (vintage, file_path as binary); row order within a file is
``row_index``.  Where a report needs a first or last row it uses ``min_by``/``max_by`` on
an order struct, which combine map-side, instead of sorting whole groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators import merge as G

ORDER = ("vintage", "file_path", "row_index")


def _order() -> Column:
    return F.struct(*[F.col(c) for c in ORDER])


def _not_null(cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return cond


def first_file_wins(staged: DataFrame, key: str, dest_table: str) -> DataFrame:
    """Per schema and non-null key: the earliest file holding it, its rows there, all files."""
    won = G.first_file_wins(staged, [key], ["DEST_SCHEMA"])
    return won.select("DEST_SCHEMA", F.lit(dest_table).alias("DEST_TABLE"),
                      F.col(key).cast("decimal(18,0)").alias("key_value"), "winning_file",
                      F.col("n_rows").cast("long").alias("n_rows"), F.col("n_files").cast("long").alias("n_files"))


def order_sensitivity(staged: DataFrame, key: str, dest_table: str) -> DataFrame:
    """Keys whose surviving file differs between path order and (vintage, path) order."""
    kf = G.key_files(staged, [key], ["DEST_SCHEMA"])
    both = kf.groupBy("DEST_SCHEMA", key).agg(
        F.min("file_path").alias("path_winner"),
        F.min(F.struct("vintage", "file_path")).getField("file_path").alias("vintage_winner"),
    )
    return both.where(F.col("path_winner") != F.col("vintage_winner")).select(
        "DEST_SCHEMA", F.lit(dest_table).alias("DEST_TABLE"), F.col(key).cast("decimal(18,0)").alias("key_value"),
        "path_winner", "vintage_winner")


def null_key_rows(staged: DataFrame, key: Sequence[str], dest_table: str) -> DataFrame:
    is_null = ~_not_null(key)
    return staged.groupBy("DEST_SCHEMA").agg(
        F.count_if(is_null).alias("n_null"),
        F.count_distinct(F.when(is_null, F.col("file_path"))).alias("n_files"),
        F.count(F.lit(1)).alias("n_rows"),
    ).select("DEST_SCHEMA", F.lit(dest_table).alias("DEST_TABLE"), "n_null", "n_files", "n_rows")


def duplicate_keys_in_file(staged: DataFrame, key: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Keys on two or more rows of one file; ``exact`` when those rows agree in every column."""
    rows = staged.where(_not_null(key))
    key_text = F.concat_ws("|", *[F.col(k).cast("decimal(38,0)").cast("string") for k in key])
    per_row = rows.select("file_path", key_text.alias("key_text"),
                          F.struct(*[F.col(f"`{c}`") for c in columns]).alias("v"))
    # The smallest and largest row of a group are equal exactly when all its rows are.
    grouped = per_row.groupBy("file_path", "key_text").agg(
        F.count(F.lit(1)).alias("n_rows"), (F.min("v") == F.max("v")).alias("exact"))
    return grouped.where(F.col("n_rows") >= 2)


def split_receipt_loss(staged: DataFrame, kept: DataFrame) -> DataFrame:
    """Receipts whose staged line numbers are not all in the loaded table."""
    def distinct_lines(df: DataFrame) -> DataFrame:
        return df.where(F.col("SALES_ID").isNotNull() & F.col("POSITION_ID").isNotNull()).select(
            "DEST_SCHEMA", "SALES_ID", "POSITION_ID").distinct()

    s = distinct_lines(staged).withColumn("s", F.lit(1))
    k = distinct_lines(kept).withColumn("k", F.lit(1))
    both = s.join(k, ["DEST_SCHEMA", "SALES_ID", "POSITION_ID"], "left")
    per = both.groupBy("DEST_SCHEMA", "SALES_ID").agg(
        F.count(F.lit(1)).alias("n_staged"), F.count("k").alias("n_kept"))
    return per.select("DEST_SCHEMA", "SALES_ID", "n_staged", "n_kept",
                      (F.col("n_staged") - F.col("n_kept")).alias("n_lost")).where(F.col("n_lost") > 0)


def insert_upsert_diff(staged: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Keys whose insert-only rows differ from their latest-wins row, with both prices.

    Insert-only keeps every row of the key's first file; latest-wins keeps its last row.
    They agree exactly when the first file holds one row for the key and it equals the
    last row in value.
    """
    rows = staged.where(F.col(key).isNotNull())
    vals = F.struct(*[F.col(f"`{c}`") for c in columns])
    kf = rows.groupBy("DEST_SCHEMA", key, "vintage", "file_path").agg(
        F.count(F.lit(1)).alias("n"), F.min("PRICE").alias("min_price"),
        F.min(vals).alias("vmin"), F.max(vals).alias("vmax"))
    first = kf.groupBy("DEST_SCHEMA", key).agg(
        F.min(F.struct("vintage", "file_path", "n", "min_price", "vmin", "vmax")).alias("f"))
    last = rows.groupBy("DEST_SCHEMA", key).agg(
        F.max_by(F.struct(F.col("file_path").alias("last_file"), F.col("PRICE").alias("last_price"), vals.alias("v")),
                 _order()).alias("l"))
    joined = first.join(last, ["DEST_SCHEMA", key])
    same = (F.col("f.n") == 1) & (F.col("f.vmin") == F.col("l.v"))
    return joined.where(~same).select(
        "DEST_SCHEMA", key, F.col("f.min_price").alias("first_price"), F.col("l.last_price").alias("last_price"),
        F.col("f.file_path").alias("first_file"), F.col("l.last_file").alias("last_file"))


def price_corrections(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("SALES_ID").isNotNull())
    priced = F.col("PRICE").isNotNull()
    per = rows.groupBy("DEST_SCHEMA", "SALES_ID").agg(
        F.min_by(F.when(priced, F.col("PRICE")), F.when(priced, _order())).alias("first_price"),
        F.max_by(F.when(priced, F.col("PRICE")), F.when(priced, _order())).alias("last_price"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_distinct("PRICE").alias("n_prices"),
    )
    return per.where(F.col("n_prices") >= 2)


def canceled_flips(staged: DataFrame) -> DataFrame:
    rows = staged.where(F.col("SALES_ID").isNotNull() & F.col("POSITION_ID").isNotNull())
    flag = F.col("CANCELED").isin("True", "False")
    per = rows.groupBy("DEST_SCHEMA", "SALES_ID", "POSITION_ID").agg(
        F.min_by(F.when(flag, F.col("CANCELED")), F.when(flag, _order())).alias("first_value"),
        F.max_by(F.when(flag, F.col("CANCELED")), F.when(flag, _order())).alias("last_value"),
        F.count_distinct("file_path").alias("n_files"),
        F.count_if(F.col("CANCELED") == "True").alias("n_true"),
        F.count_if(F.col("CANCELED") == "False").alias("n_false"),
    )
    return per.where((F.col("n_true") > 0) & (F.col("n_false") > 0)).drop("n_true", "n_false")


def delivery_lag_profile(staged: DataFrame, winners: DataFrame) -> DataFrame:
    """Days from business day to delivery per schema; ``n_first`` counts rows of winning files.

    ``winners`` has ``DEST_SCHEMA``, ``SALES_ID`` and ``winning_file``.
    """
    rows = staged.where(F.col("SALES_DATE").isNotNull())
    w = winners.select("DEST_SCHEMA", "SALES_ID", F.col("winning_file").alias("file_path"), F.lit(1).alias("won"))
    tagged = rows.join(w, ["DEST_SCHEMA", "SALES_ID", "file_path"], "left")
    return tagged.groupBy("DEST_SCHEMA", F.datediff("vintage", "SALES_DATE").cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.count("won").alias("n_first"))


def _norm_text(c: str) -> Column:
    """Text compared without case or white-space differences (Unicode white space included)."""
    return F.lower(F.trim(F.regexp_replace(F.col(c), r"(?U)\s+", " ")))


def article_history(staged: DataFrame, columns: Sequence[str], day: str = "vintage") -> DataFrame:
    """A version history of every article: one row per real change from day to day.

    ``columns`` are the compared columns other than ``ARTICLE_ID``.  ``day`` is the column that dates the
    changes: the delivery's own date, or the date of the run that loaded it.

    A day's state is its last row; a new version starts when the state differs from the
    previous day's state (names compared after normalising white space and case).  The
    windows are per article, a few rows per delivery day.
    """
    rows = staged.where(F.col("ARTICLE_ID").isNotNull())
    vals = F.struct(*[F.col(f"`{c}`") for c in columns])
    state = rows.groupBy("DEST_SCHEMA", "ARTICLE_ID", F.col(day).alias("day")).agg(
        F.max_by(vals, F.struct("vintage", "file_path", "row_index")).alias("s"))
    cmp_cols = [(_norm_text(f"s.{c}") if c in ("DESCRIPTION", "PRODUCT_GROUP_DESC") else F.col(f"s.`{c}`")).alias(c)
                for c in columns]
    state = state.select("DEST_SCHEMA", "ARTICLE_ID", "day", "s", F.struct(*cmp_cols).alias("cmp"))
    w = Window.partitionBy("DEST_SCHEMA", "ARTICLE_ID").orderBy("day")
    prev = F.lag("cmp").over(w)
    changed = state.select("*", (prev.isNull() | ~prev.eqNullSafe(F.col("cmp"))).alias("new"))
    starts = changed.where("new")
    nxt = F.lead("day").over(Window.partitionBy("DEST_SCHEMA", "ARTICLE_ID").orderBy("day"))
    return starts.select(
        "DEST_SCHEMA", "ARTICLE_ID", F.col("day").alias("valid_from"), nxt.alias("valid_to"),
        *[F.col(f"s.`{c}`").alias(c) for c in columns])
