"""Reports over the loaded retail tables: receipts (SALES), receipt lines (SALES_POSITIONS)
and articles (ARTICLE).

Every function takes the loaded tables as DataFrames carrying a ``DEST_SCHEMA`` column (one
destination schema per delivering organisation, such as ``RETAIL`` or ``OUTLET``) and
matches rows within the same schema unless it says otherwise.  All work is joins and
aggregations; joins are on keys, so each shuffles on the key and aggregations combine
partially before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def _month(col: str) -> Column:
    return F.trunc(F.col(col), "month")


def _live(positions: DataFrame) -> DataFrame:
    """Lines not cancelled at the till; a null flag counts as live."""
    return positions.where(F.col("CANCELED").isNull() | (F.col("CANCELED") != F.lit("True")))


def _sum_money(col: str, zero: bool) -> Column:
    s = F.sum(F.col(col)).cast(MONEY)
    return F.coalesce(s, F.lit(0).cast(MONEY)) if zero else s


def monthly_sales_summary(sales: DataFrame) -> DataFrame:
    """Sales rows and revenue per schema and month of SALES_DATE (null dates: null month)."""
    return sales.groupBy("DEST_SCHEMA", _month("SALES_DATE").alias("month")).agg(
        F.count(F.lit(1)).alias("n_sales"), _sum_money("PRICE", zero=False).alias("revenue"))


def market_daily_revenue(sales: DataFrame) -> DataFrame:
    keyed = sales.where(F.col("SALES_ID").isNotNull())
    return keyed.groupBy("DEST_SCHEMA", "MARKET_ID", "SALES_DATE").agg(
        F.count(F.lit(1)).alias("n_receipts"),
        _sum_money("PRICE", zero=True).alias("revenue"),
        F.count("LOYALTY_ID").alias("n_loyalty"),
    )


def hourly_sales_profile(sales: DataFrame) -> DataFrame:
    keyed = sales.where(F.col("SALES_ID").isNotNull() & F.col("SALES_TIMESTAMP").isNotNull())
    return keyed.groupBy("DEST_SCHEMA", F.hour("SALES_TIMESTAMP").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("n_receipts"), _sum_money("PRICE", zero=True).alias("revenue"))


def loyalty_monthly(sales: DataFrame) -> DataFrame:
    keyed = sales.where(F.col("SALES_ID").isNotNull())
    return keyed.groupBy("DEST_SCHEMA", _month("SALES_DATE").alias("month")).agg(
        F.count(F.lit(1)).alias("n_receipts"),
        F.count("LOYALTY_ID").alias("n_loyalty"),
        F.count_distinct("LOYALTY_ID").alias("n_cards"),
    )


def approx_distinct_cards(sales: DataFrame, size: int = 14) -> DataFrame:
    """Distinct loyalty cards per schema, store and month, by theta sketches.

    Sketches merge map-side, so a store holding a large share of all receipts costs one sketch of
    bounded size per task instead of a shuffle of its card ids.  A sketch counts exactly up to
    2**size cards and stays well inside five percent beyond; an empty group estimates 0.
    """
    keyed = sales.where(F.col("SALES_ID").isNotNull())
    sketch = F.theta_sketch_agg(F.col("LOYALTY_ID").cast("long"), size)
    return keyed.groupBy("DEST_SCHEMA", "MARKET_ID", _month("SALES_DATE").alias("month")).agg(
        F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias("cards_estimate"))


def receipt_price_quantiles(sales: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile receipt price per schema.

    ``percentile_approx`` keeps a mergeable sketch per group and returns stored values;
    ``accuracy`` 10000 bounds the rank error by n / 10000, well inside one percent.
    """
    keyed = sales.where(F.col("SALES_ID").isNotNull() & F.col("PRICE").isNotNull())
    q = F.percentile_approx("PRICE", [0.5, 0.9, 0.99], accuracy)
    out = keyed.groupBy("DEST_SCHEMA").agg(F.count(F.lit(1)).alias("n_receipts"), q.alias("q"))
    return out.select(
        "DEST_SCHEMA", "n_receipts",
        *[F.col("q")[i].cast("decimal(12,2)").alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def _line_counts(positions: DataFrame) -> DataFrame:
    """Live lines per (schema, receipt): combined map-side before the shuffle."""
    return _live(positions).where(F.col("SALES_ID").isNotNull()).groupBy("DEST_SCHEMA", "SALES_ID").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum("PRICE").cast(MONEY).alias("lines_total"),
    )


def basket_size_distribution(sales: DataFrame, positions: DataFrame) -> DataFrame:
    receipts = sales.where(F.col("SALES_ID").isNotNull()).select("DEST_SCHEMA", "SALES_ID")
    sized = receipts.join(_line_counts(positions), ["DEST_SCHEMA", "SALES_ID"], "left")
    return sized.groupBy("DEST_SCHEMA", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines")).agg(
        F.count(F.lit(1)).alias("n_receipts"))


def receipt_price_check(sales: DataFrame, positions: DataFrame) -> DataFrame:
    """Receipts whose PRICE differs from the sum of their live line prices."""
    receipts = sales.where(F.col("SALES_ID").isNotNull() & F.col("PRICE").isNotNull()).select(
        "DEST_SCHEMA", "SALES_ID", "PRICE")
    lines = _line_counts(positions)
    joined = receipts.join(lines, ["DEST_SCHEMA", "SALES_ID"], "left")
    total = F.coalesce("lines_total", F.lit(0).cast(MONEY))
    out = joined.select(
        "DEST_SCHEMA", "SALES_ID", "PRICE", total.alias("lines_total"),
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        (F.col("PRICE") - total).cast("decimal(23,2)").alias("difference"),
    )
    return out.where(F.col("PRICE") != F.col("lines_total"))


def change_check(sales: DataFrame) -> DataFrame:
    """Receipts where money given minus change returned is not the price."""
    rows = sales.where(F.col("SALES_ID").isNotNull() & F.col("PRICE").isNotNull()
                       & F.col("MONEY_GIVEN").isNotNull() & F.col("RETURNED_CHANGE").isNotNull())
    gap = (F.col("MONEY_GIVEN") - F.col("RETURNED_CHANGE") - F.col("PRICE")).cast("decimal(14,2)")
    return rows.select("DEST_SCHEMA", "SALES_ID", "PRICE", "MONEY_GIVEN", "RETURNED_CHANGE", gap.alias("gap")).where(
        F.col("gap") != 0)


#: Missing receipt numbers that are expanded at once.
GAP_BLOCK = 10_000


def missing_receipt_numbers(sales: DataFrame) -> DataFrame:
    """Receipt numbers never delivered, per store, till and business day.

    Each group's numbers are sorted by one window and only the gaps between neighbours
    are expanded, so work is proportional to rows plus missing numbers.  A gap is cut into
    blocks first, so that one absurd receipt number needs no array of its own length.
    """
    grp = ["DEST_SCHEMA", "MARKET_ID", "TERMINAL_ID", "SALES_DATE"]
    rows = sales.where(F.col("MARKET_ID").isNotNull() & F.col("TERMINAL_ID").isNotNull()
                       & F.col("SALES_DATE").isNotNull() & F.col("TERMINAL_DAILY_SALES_NR").isNotNull())
    nrs = rows.select(*grp, F.col("TERMINAL_DAILY_SALES_NR").cast("long").alias("nr")).distinct()
    prev = F.lag("nr").over(Window.partitionBy(*grp).orderBy("nr"))
    gaps = nrs.select(*grp, "nr", F.coalesce(prev, F.lit(0)).alias("prev")).where(F.col("nr") - F.col("prev") > 1)
    blocks = gaps.select(*grp, "nr", F.explode(F.sequence(F.col("prev") + 1, F.col("nr") - 1, F.lit(GAP_BLOCK))).alias("start"))
    blocks = blocks.repartition(*grp, "start")  # a long gap is expanded by many tasks, one block at a time
    last = F.least(F.col("start") + GAP_BLOCK - 1, F.col("nr") - 1)
    return blocks.select(*grp, F.explode(F.sequence("start", last)).alias("missing_nr"))


def unknown_articles(positions: DataFrame, articles: DataFrame) -> DataFrame:
    """Sold articles that no schema's article table describes."""
    known = articles.where(F.col("ARTICLE_ID").isNotNull()).select("ARTICLE_ID").distinct()
    lines = positions.where(F.col("ARTICLE_ID").isNotNull())
    per = lines.groupBy("DEST_SCHEMA", "ARTICLE_ID").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("SALES_ID").alias("n_receipts"))
    return per.join(known, "ARTICLE_ID", "left_anti").select("DEST_SCHEMA", "ARTICLE_ID", "n_lines", "n_receipts")


def ean_check_digit(ean13: Column) -> Column:
    """Expected EAN-13 check digit of a 13-character digit string (weights 1,3,1,3,... from the left)."""
    total = F.lit(0)
    for i in range(12):
        total = total + F.substring(ean13, i + 1, 1).cast("int") * F.lit(3 if i % 2 else 1)
    return ((F.lit(10) - total % 10) % 10).cast("int")


def invalid_ean(articles: DataFrame) -> DataFrame:
    rows = articles.where(F.col("EAN").isNotNull())
    digits = F.lpad(F.col("EAN").cast("decimal(13,0)").cast("string"), 13, "0")
    checked = rows.select("DEST_SCHEMA", "ARTICLE_ID", "EAN", ean_check_digit(digits).alias("expected_check"),
                          F.substring(digits, 13, 1).cast("int").alias("actual"))
    return checked.where(F.col("actual") != F.col("expected_check")).drop("actual")


def top_articles_by_revenue(positions: DataFrame, articles: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` articles with the highest live line revenue per schema, with their names.

    The ranking window runs over one row per (schema, article) after the aggregation, so
    its partitions hold at most the catalog size, not the line count.
    """
    per = _live(positions).where(F.col("ARTICLE_ID").isNotNull()).groupBy("DEST_SCHEMA", "ARTICLE_ID").agg(
        F.sum("PRICE").cast(MONEY).alias("revenue"), F.count(F.lit(1)).alias("n_lines"))
    rnk = F.row_number().over(Window.partitionBy("DEST_SCHEMA").orderBy(
        F.col("revenue").desc_nulls_last(), F.col("ARTICLE_ID").asc()))
    top = per.select("*", rnk.cast("int").alias("rnk")).where(F.col("rnk") <= n)
    names = articles.select("DEST_SCHEMA", "ARTICLE_ID", "DESCRIPTION").where(F.col("ARTICLE_ID").isNotNull())
    names = names.groupBy("DEST_SCHEMA", "ARTICLE_ID").agg(F.min("DESCRIPTION").alias("DESCRIPTION"))
    return top.join(names, ["DEST_SCHEMA", "ARTICLE_ID"], "left").select(
        "DEST_SCHEMA", "rnk", "ARTICLE_ID", "DESCRIPTION", "revenue", "n_lines")


def product_group_revenue(positions: DataFrame, articles: DataFrame) -> DataFrame:
    """Live line revenue per product group.  Lines are summed per article before the join, so an
    article on a tenth of all lines meets the join as one row."""
    groups = articles.where(F.col("ARTICLE_ID").isNotNull()).select(
        "DEST_SCHEMA", "ARTICLE_ID", "PRODUCT_GROUP", F.upper(F.trim("PRODUCT_GROUP_DESC")).alias("group_desc"))
    per = _live(positions).groupBy("DEST_SCHEMA", "ARTICLE_ID").agg(
        F.sum("PRICE").alias("PRICE"), F.sum("AMOUNT").alias("AMOUNT"), F.count(F.lit(1)).alias("n"))
    return per.join(groups, ["DEST_SCHEMA", "ARTICLE_ID"], "left").groupBy("DEST_SCHEMA", "PRODUCT_GROUP").agg(
        F.min("group_desc").alias("group_desc"),
        F.sum("PRICE").cast(MONEY).alias("revenue"),
        F.sum("AMOUNT").cast(MONEY).alias("quantity"),
        F.sum("n").alias("n_lines"),
    )


def receipt_lines_enriched(sales: DataFrame, positions: DataFrame, articles: DataFrame) -> DataFrame:
    """Each keyed receipt line with its receipt's day and store and its article's name and group.

    An article that several schemas describe is taken from the first of them by name.
    """
    lines = positions.where(F.col("SALES_ID").isNotNull() & F.col("POSITION_ID").isNotNull())
    receipts = sales.where(F.col("SALES_ID").isNotNull()).select("DEST_SCHEMA", "SALES_ID", "SALES_DATE", "MARKET_ID")
    items = articles.where(F.col("ARTICLE_ID").isNotNull()).groupBy("ARTICLE_ID").agg(
        F.min(F.struct("DEST_SCHEMA", "DESCRIPTION", "PRODUCT_GROUP")).alias("item")).select("ARTICLE_ID", "item.DESCRIPTION", "item.PRODUCT_GROUP")
    return (lines.join(receipts, ["DEST_SCHEMA", "SALES_ID"], "left")
            .join(items, "ARTICLE_ID", "left")
            .select("DEST_SCHEMA", "SALES_ID", "POSITION_ID", "ARTICLE_ID", "AMOUNT", "PRICE", "CANCELED",
                    "SALES_DATE", "MARKET_ID", "DESCRIPTION", "PRODUCT_GROUP"))


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows and nulls per column of each loaded table, in one pass per table.

    ``tables`` maps a table name (``SALES``...) to its loaded rows with ``DEST_SCHEMA``.
    """
    parts = []
    for name, df in tables.items():
        cols = [c for c in df.columns if c != "DEST_SCHEMA"]
        agg = df.groupBy("DEST_SCHEMA").agg(
            F.count(F.lit(1)).alias("n_rows"),
            *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n_{i}") for i, c in enumerate(cols)],
        )
        stacked = agg.select(
            "DEST_SCHEMA", F.lit(name).alias("DEST_TABLE"), "n_rows",
            F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{i}").alias("n_null"))
                                for i, c in enumerate(cols)])).alias("s"),
        )
        parts.append(stacked.select("DEST_SCHEMA", "DEST_TABLE", "s.column_name",
                                    F.col("n_rows").cast("long").alias("n_rows"),
                                    F.col("s.n_null").cast("long").alias("n_null")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
