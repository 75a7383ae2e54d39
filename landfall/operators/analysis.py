"""Analyses of the retail tables that follow prices, receipts and baskets over time.

All functions take rows with a ``DEST_SCHEMA`` column.  Rows are combined per key and day, month or receipt before
anything is compared, so an article or receipt on a large share of all rows meets the later steps as a few rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landfall.operators.retail import MONEY, _live, _month


def margin_as_sold(positions: DataFrame, sales: DataFrame, article_rows: DataFrame) -> DataFrame:
    """Gross margin per schema, month and product group, at the costs in force on each day of sale.

    ``article_rows`` are delivered rows with ``vintage``, ``file_path`` and ``row_index``.  A line takes its article's
    last row delivered on or before the day of its receipt, whatever schema delivered it.  Lines without such a row,
    or without a price, amount or cost, are counted as ``n_uncosted`` and left out of the sums.
    """
    days = sales.where(F.col("SALES_ID").isNotNull()).select("DEST_SCHEMA", "SALES_ID", F.col("SALES_DATE").alias("day"))
    lines = _live(positions).join(days, ["DEST_SCHEMA", "SALES_ID"])
    whole = F.col("PRICE").isNotNull() & F.col("AMOUNT").isNotNull()
    sold = lines.groupBy("DEST_SCHEMA", "ARTICLE_ID", "day").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if(whole).alias("n_whole"),
        F.sum(F.when(whole, F.col("PRICE"))).alias("revenue"), F.sum(F.when(whole, F.col("AMOUNT"))).alias("amount"))

    # As-of join: articles and their days of sale in one order; each day sees the last article row before it.
    costs = article_rows.where(F.col("ARTICLE_ID").isNotNull()).groupBy("ARTICLE_ID", F.col("vintage").alias("day")).agg(
        F.max_by(F.struct("PRODUCT_GROUP", (F.col("PURCHASE_PRICE") + F.col("DISTRIBUTION_COST")).alias("unit_cost")),
                 F.struct("file_path", "row_index")).alias("article"))
    dated = F.col("ARTICLE_ID").isNotNull() & F.col("day").isNotNull()
    both = costs.withColumn("is_sale", F.lit(False)).unionByName(sold.where(dated).withColumn("is_sale", F.lit(True)), allowMissingColumns=True)
    before = Window.partitionBy("ARTICLE_ID").orderBy("day", "is_sale").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    costed = both.withColumn("article", F.last("article", ignorenulls=True).over(before)).where("is_sale").drop("is_sale")
    costed = costed.unionByName(sold.where(~dated), allowMissingColumns=True)

    known = F.col("article.unit_cost").isNotNull()
    zero = lambda total, kind: F.coalesce(total, F.lit(0)).cast(kind)
    return costed.groupBy("DEST_SCHEMA", _month("day").alias("month"), F.col("article.PRODUCT_GROUP").alias("PRODUCT_GROUP")).agg(
        F.sum("n_lines").alias("n_lines"),
        F.sum(F.col("n_lines") - F.when(known, F.col("n_whole")).otherwise(0)).alias("n_uncosted"),
        zero(F.sum(F.when(known, F.col("revenue"))), MONEY).alias("revenue"),
        zero(F.sum((F.col("amount") * F.col("article.unit_cost")).cast("decimal(32,4)")), "decimal(32,4)").alias("cost"),
    ).withColumn("margin", (F.col("revenue") - F.col("cost")).cast("decimal(33,4)"))


def restated_revenue(rows: DataFrame, close_after: str = "INTERVAL '4 04:00:00' DAY TO SECOND") -> DataFrame:
    """How far deliveries that came after a month's books were closed moved its revenue.

    ``rows`` are delivered receipts with ``vintage``, ``file_path``, ``row_index`` and ``landed_at``.  At any moment a
    receipt is its last delivered row, in file order, among the files that had landed.  A month is closed
    ``close_after`` the start of the next one.
    """
    # The first month whose closing sees the row.
    seen = F.trunc(F.to_date(F.col("landed_at") - F.expr(close_after) - F.expr("INTERVAL 1 MICROSECOND")), "month")
    row = F.struct("vintage", "file_path", "row_index", _month("SALES_DATE").alias("month"), "PRICE")
    per_closing = rows.where(F.col("SALES_ID").isNotNull()).groupBy("DEST_SCHEMA", "SALES_ID", seen.alias("seen")).agg(F.max(row).alias("row"))
    receipts = per_closing.groupBy("DEST_SCHEMA", "SALES_ID").agg(F.collect_list(F.struct("seen", "row")).alias("rows"))  # one row a month at most
    per_month = receipts.select("DEST_SCHEMA", "rows", F.explode(F.array_distinct(F.col("rows.row.month"))).alias("month"))
    states = per_month.select(
        "DEST_SCHEMA", "month", F.array_max(F.col("rows.row")).alias("final"),
        F.array_max(F.transform(F.filter("rows", lambda r: r["seen"] <= F.col("month")), lambda r: r["row"])).alias("closed"))
    in_final, in_closed = (F.coalesce(F.col(f"{s}.month") == F.col("month"), F.lit(False)) for s in ("final", "closed"))
    total = lambda inside, price: F.coalesce(F.sum(F.when(inside, F.col(price))), F.lit(0)).cast(MONEY)
    return states.where(in_final | in_closed).groupBy("DEST_SCHEMA", "month").agg(
        total(in_closed, "closed.PRICE").alias("closed_revenue"), total(in_final, "final.PRICE").alias("final_revenue"),
        F.count_if(in_final & F.col("closed").isNull()).alias("n_late"),
        F.count_if(in_final & F.col("closed").isNotNull() & ~F.col("closed.PRICE").eqNullSafe(F.col("final.PRICE"))).alias("n_corrected"))


def bought_together(positions: DataFrame, one_in: int = 1000) -> DataFrame:
    """Pairs of articles that share at least one in ``one_in`` of a schema's receipts, and more than chance would give.

    ``lift`` is the pair's share of receipts divided by the product of both articles' shares.  An article too rare to
    be in any such pair is dropped before pairs are built, and a receipt's pairs are made one article at a time.
    """
    lines = _live(positions).where(F.col("SALES_ID").isNotNull() & F.col("ARTICLE_ID").isNotNull())
    baskets = lines.groupBy("DEST_SCHEMA", "SALES_ID").agg(F.collect_set("ARTICLE_ID").alias("articles"))
    receipts = baskets.groupBy("DEST_SCHEMA").agg(F.count(F.lit(1)).alias("n_receipts"))
    items = baskets.select("DEST_SCHEMA", "SALES_ID", F.explode("articles").alias("article"))
    common = items.groupBy("DEST_SCHEMA", "article").agg(F.count(F.lit(1)).alias("n")).join(receipts, "DEST_SCHEMA").where(
        F.col("n") * one_in >= F.col("n_receipts"))

    kept = items.join(common.select("DEST_SCHEMA", "article"), ["DEST_SCHEMA", "article"]).groupBy("DEST_SCHEMA", "SALES_ID").agg(
        F.sort_array(F.collect_list("article")).alias("articles"))
    first = kept.select("DEST_SCHEMA", "articles", F.posexplode("articles").alias("at", "article_a"))
    pairs = first.select("DEST_SCHEMA", "article_a", F.explode(F.slice("articles", F.col("at") + 2, F.size("articles"))).alias("article_b"))
    counts = pairs.groupBy("DEST_SCHEMA", "article_a", "article_b").agg(F.count(F.lit(1)).alias("n_together"))
    for side in ("a", "b"):
        held = common.select("DEST_SCHEMA", F.col("article").alias(f"article_{side}"), F.col("n").alias(f"n_{side}"),
                             *(["n_receipts"] if side == "a" else []))
        counts = counts.join(held, ["DEST_SCHEMA", f"article_{side}"])
    whole = lambda a, b: F.col(a).cast("decimal(19,0)") * F.col(b).cast("decimal(19,0)")
    found = counts.where((F.col("n_together") * one_in >= F.col("n_receipts")) & (whole("n_together", "n_receipts") > whole("n_a", "n_b")))
    lift = whole("n_together", "n_receipts").cast("double") / whole("n_a", "n_b").cast("double")
    return found.select("DEST_SCHEMA", "article_a", "article_b", "n_together", "n_a", "n_b", lift.alias("lift"))


def card_retention(sales: DataFrame) -> DataFrame:
    """How many loyalty cards of each month's newcomers were used again in every later month.

    A card is new in the month of its first sale in a schema.  Months without any use of the schema's cards give no
    row; months in which just the newcomers stayed away give one with 0.
    """
    used = sales.where(F.col("LOYALTY_ID").isNotNull() & F.col("SALES_DATE").isNotNull())
    cards = used.groupBy("DEST_SCHEMA", "LOYALTY_ID").agg(F.collect_set(_month("SALES_DATE")).alias("months"))  # one entry a month at most
    active = cards.select("DEST_SCHEMA", F.array_min("months").alias("cohort"), F.explode("months").alias("month")).groupBy(
        "DEST_SCHEMA", "cohort", "month").agg(F.count(F.lit(1)).alias("n_active"))
    cohorts = active.where(F.col("month") == F.col("cohort")).select("DEST_SCHEMA", "cohort", F.col("n_active").alias("n_cards"))
    months = active.select("DEST_SCHEMA", "month").distinct()
    grid = cohorts.join(months, "DEST_SCHEMA").where(F.col("month") >= F.col("cohort"))  # months by months
    n_active = F.coalesce("n_active", F.lit(0))
    return grid.join(active, ["DEST_SCHEMA", "cohort", "month"], "left").select(
        "DEST_SCHEMA", "cohort", "month", "n_cards", n_active.alias("n_active"), (n_active / F.col("n_cards")).alias("share_active"))


def demand_forecast(positions: DataFrame, sales: DataFrame, last_day: _dt.date, days: int = 14, half_life: int = 21) -> DataFrame:
    """Expected quantity of every article that a store sells, for each of the ``days`` after ``last_day``.

    An article's level in a store is its mean daily quantity over all days since the store's first sale, days without
    sales included, and each day counts half as much as one ``half_life`` days later.  The store's own weekday pattern, over
    all its articles, spreads that level over the week; weekdays on which it never sold get 0.  A day on which a schema
    sold over three times its usual quantity, the median of the last 13 weeks' days with sales, is scaled down to that:
    the forecast is for ordinary days.  Sales after ``last_day`` are not looked at.  Output: ``DEST_SCHEMA``, ``MARKET_ID``, ``ARTICLE_ID``, ``day``, ``quantity``.
    """
    store = ["DEST_SCHEMA", "MARKET_ID"]
    receipts = sales.where(F.col("SALES_ID").isNotNull() & F.col("MARKET_ID").isNotNull() & (F.col("SALES_DATE") <= F.lit(last_day))).select(
        *store, "SALES_ID", F.col("SALES_DATE").alias("day"))
    lines = _live(positions).where(F.col("ARTICLE_ID").isNotNull() & F.col("AMOUNT").isNotNull())
    weight = F.pow(F.lit(0.5), F.date_diff(F.lit(last_day), "day") / half_life)
    sold = lines.join(receipts, ["DEST_SCHEMA", "SALES_ID"]).groupBy(*store, "ARTICLE_ID", "day").agg(
        F.sum("AMOUNT").cast("double").alias("quantity"))
    totals = sold.groupBy("DEST_SCHEMA", "day").agg(F.sum("quantity").alias("total"))  # one row a day
    usual = totals.where((F.col("total") > 0) & (F.date_diff(F.lit(last_day), "day") < 91)).groupBy("DEST_SCHEMA").agg(F.median("total").alias("usual"))
    busy = totals.join(usual, "DEST_SCHEMA").where(F.col("total") > 3 * F.col("usual")).select(
        "DEST_SCHEMA", "day", (F.col("usual") / F.col("total")).alias("scale"))
    sold = sold.join(busy, ["DEST_SCHEMA", "day"], "left").withColumn("weighted", F.col("quantity") * weight * F.coalesce("scale", F.lit(1.0)))

    weekday = F.weekday("day").alias("weekday")
    opened = receipts.groupBy(*store).agg(F.min("day").alias("first"))
    open_days = opened.select(*store, F.explode(F.sequence("first", F.lit(last_day))).alias("day")).groupBy(*store, weekday).agg(F.sum(weight).alias("base"))
    per_weekday = sold.groupBy(*store, weekday).agg(F.sum("weighted").alias("weighted"))
    whole = Window.partitionBy(*store)  # seven rows a store at most
    pattern = open_days.join(per_weekday, [*store, "weekday"], "left").select(
        *store, "weekday", F.sum("base").over(whole).alias("all_days"),
        F.try_divide(F.coalesce("weighted", F.lit(0.0)) / F.col("base"), F.sum("weighted").over(whole) / F.sum("base").over(whole)).alias("factor"))
    ahead = F.explode(F.sequence(F.date_add(F.lit(last_day), 1), F.date_add(F.lit(last_day), days))).alias("day")
    coming = pattern.groupBy(*store).agg(F.first("all_days").alias("all_days"), F.map_from_entries(
        F.collect_list(F.struct("weekday", "factor"))).alias("factors")).select(*store, "all_days", "factors", ahead)
    factor = F.coalesce(F.try_element_at("factors", F.weekday("day")), F.lit(0.0))
    levels = sold.groupBy(*store, "ARTICLE_ID").agg(F.sum("weighted").alias("weighted"))
    return levels.join(coming, store).select(
        *store, "ARTICLE_ID", "day", F.greatest(F.col("weighted") / F.col("all_days") * factor, F.lit(0.0)).alias("quantity"))
