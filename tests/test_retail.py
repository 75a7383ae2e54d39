"""Reports over small loaded tables (all rows made up here)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from landfall.operators import retail as R

DAY = dt.date(2021, 10, 18)


def test_long_gaps_of_receipt_numbers_are_expanded_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(R, "GAP_BLOCK", 3)
    sales = spark.createDataFrame([("A", 1, 1, DAY, n) for n in (2, 3, 12, None)],
                                  "DEST_SCHEMA string, MARKET_ID int, TERMINAL_ID int, SALES_DATE date, TERMINAL_DAILY_SALES_NR int")
    assert sorted(r.missing_nr for r in R.missing_receipt_numbers(sales).collect()) == [1, *range(4, 12)]


def test_an_absurd_receipt_number_needs_no_array_of_its_length(spark):
    sales = spark.createDataFrame([("A", 1, 1, DAY, 999_999_999)],
                                  "DEST_SCHEMA string, MARKET_ID int, TERMINAL_ID int, SALES_DATE date, TERMINAL_DAILY_SALES_NR int")
    assert [r.missing_nr for r in R.missing_receipt_numbers(sales).limit(3).collect()] == [1, 2, 3]


def _positions(spark):
    rows = [("A", 1, 1, 7, Decimal(1), Decimal("2.00"), None), ("A", 1, 2, 7, Decimal(2), Decimal("3.00"), None),
            ("B", 1, 1, 8, Decimal(1), None, None), ("A", 2, 1, None, None, Decimal("1.00"), None)]
    return spark.createDataFrame(rows, "DEST_SCHEMA string, SALES_ID int, POSITION_ID int, ARTICLE_ID int, "
                                       "AMOUNT decimal(12,2), PRICE decimal(12,2), CANCELED string")


def test_an_article_of_two_schemas_gives_one_row_per_line(spark):
    sales = spark.createDataFrame([("A", 1, DAY, 5)], "DEST_SCHEMA string, SALES_ID int, SALES_DATE date, MARKET_ID int")
    articles = spark.createDataFrame([("B", 7, "b", 2), ("A", 7, "a", 1)], "DEST_SCHEMA string, ARTICLE_ID int, DESCRIPTION string, PRODUCT_GROUP int")
    got = R.receipt_lines_enriched(sales, _positions(spark), articles).collect()
    assert sorted((r.DEST_SCHEMA, r.SALES_ID, r.POSITION_ID, r.DESCRIPTION or "") for r in got) == [
        ("A", 1, 1, "a"), ("A", 1, 2, "a"), ("A", 2, 1, ""), ("B", 1, 1, "")]


def test_revenue_per_product_group(spark):
    articles = spark.createDataFrame([("A", 7, 1, " food ")], "DEST_SCHEMA string, ARTICLE_ID int, PRODUCT_GROUP int, PRODUCT_GROUP_DESC string")
    got = {(r.DEST_SCHEMA, r.PRODUCT_GROUP): (r.group_desc, r.revenue, r.quantity, r.n_lines)
           for r in R.product_group_revenue(_positions(spark), articles).collect()}
    assert got == {("A", 1): ("FOOD", Decimal("5.00"), Decimal("3.00"), 2), ("A", None): (None, Decimal("1.00"), None, 1),
                   ("B", None): (None, None, Decimal("1.00"), 1)}
