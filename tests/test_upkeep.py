"""Upkeep of small loaded targets and their summaries; all deliveries are made up here."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from dataclasses import replace
from decimal import Decimal

import pyarrow as pa
import pytest

from landfall.config import UPSERT, TableSpec
from landfall.operators import analysis as A
from landfall.operators.retail import market_daily_revenue
from landfall.plans import load as LD
from landfall.plans import summaries as SM
from landfall.sources import catalog as C
from test_load import _config, _d, _sales, _write

DAYS = {17: ([1, 2, None], ["1", "2", "7"]), 18: ([2, 3, 3, None], ["9", "3", "3", "8"]), 19: ([3, 4, 5], ["4", "4", "5"])}


def _deliver(root, day, ids, prices, old=True):
    path = f"x_202110{day}/retail/sales/a.parquet"
    _write(root, path, _sales(_d(ids), [Decimal(p) for p in prices]))
    if old:  # long before any load here
        os.utime(os.path.join(root, path), (1_634_000_000, 1_634_000_000))


def _loaded(spark, workdir, name="t", days=DAYS, **kw):
    root = os.path.join(workdir, f"tree-{name}")
    for day, rows in days.items():
        _deliver(root, day, *rows)
    cfg = _config(root, os.path.join(workdir, name), **kw)
    return cfg, LD.incremental_load(spark, cfg)


def _rows(spark, cfg):
    return Counter(tuple(r) for r in LD.loaded_table(spark, cfg, "RETAIL", "SALES").collect())


def test_a_summary_follows_each_run_and_catches_up_after_one_it_missed(spark, workdir):
    columns = ["SALES_ID", "PRICE", "MARKET_ID", "SALES_DATE", "LOYALTY_ID"]
    spec = TableSpec(key=("SALES_ID",), mode=UPSERT)
    root = os.path.join(workdir, "tree")
    cfg = _config(root, os.path.join(workdir, "t"), allow_list={"SALES": columns}, tables={"SALES": spec})

    def run(day, rows):
        ids, prices, markets, dates, cards = zip(*rows)
        table = _sales(_d(ids), [p and Decimal(p) for p in prices])
        for name, values in (("MARKET_ID", markets), ("LOYALTY_ID", cards)):
            table = table.append_column(name, pa.array(_d(values), pa.decimal128(9, 0)))
        _write(root, f"x_202110{day}/retail/sales/a.parquet", table.append_column("SALES_DATE", pa.array([d and dt.date(2021, 10, d) for d in dates])))
        return LD.incremental_load(spark, cfg)

    def check():
        want = market_daily_revenue(LD.loaded_table(spark, cfg, "RETAIL", "SALES"))
        got = SM.daily_revenue(spark, cfg, "RETAIL")
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.select(got.columns).collect()))

    first = run(17, [(1, "1", 1, 1, 5), (2, "2", 1, 1, None), (3, None, 2, 2, None), (None, "9", 1, 1, 5), (4, "4", None, None, None)])
    assert SM.refresh_daily_revenue(spark, cfg, first).count() == 3
    check()
    second = run(18, [(1, "1", 1, 1, 6), (3, "3", 1, 2, None), (5, "0", None, None, 7)])  # a card changed, a store changed, one receipt more
    report = {(r.MARKET_ID, r.SALES_DATE and r.SALES_DATE.day): tuple(r)[3:] for r in SM.refresh_daily_revenue(spark, cfg, second).collect()}
    assert report == {(2, 2): (1, None, 0, None, 0, None), (1, 2): (None, 1, None, 3, None, 0), (None, None): (1, 2, 4, 4, 0, 1)}
    check()
    assert SM.refresh_daily_revenue(spark, cfg, second).count() == 0
    run(19, [(2, "5", 1, 1, None)])  # not followed by a refresh
    assert SM.refresh_daily_revenue(spark, cfg, run(20, [(6, "6", 6, 6, 6)])).count() == 2
    check()
    again = LD.incremental_load(spark, replace(cfg, use_log=False))
    assert SM.refresh_daily_revenue(spark, cfg, again).count() == 0
    check()


@pytest.mark.parametrize("rush", [1, 50])  # one day with many times the usual sales changes nothing
def test_forecast_finds_a_stores_level_and_week(spark, rush):
    days = [dt.date(2021, 8, 2) + dt.timedelta(i) for i in range(70)]
    per_day = lambda d: 0 if d.weekday() == 6 else 10 + 4 * (d.weekday() == 5)  # closed on Sundays, busier on Saturdays
    sales = [("A", i, 1, d) for i, d in enumerate(days) if per_day(d)] + [("A", 999, 1, dt.date(2021, 12, 1)), ("A", None, 1, days[0])]
    lines = [("A", i, a, Decimal(per_day(d) * a * (rush if i == 50 else 1)), Decimal(1), None) for i, d in enumerate(days) if per_day(d) for a in (1, 2)]
    lines += [("A", 999, 1, Decimal(5000), Decimal(1), None), ("A", 0, None, Decimal(5), None, None), ("A", 0, 1, None, None, None)]
    got = A.demand_forecast(
        spark.createDataFrame(lines, "DEST_SCHEMA string, SALES_ID int, ARTICLE_ID int, AMOUNT decimal(12,2), PRICE decimal(12,2), CANCELED string"),
        spark.createDataFrame(sales, "DEST_SCHEMA string, SALES_ID int, MARKET_ID int, SALES_DATE date"), days[-1]).collect()
    assert len(got) == 28 and {r.day for r in got} == {days[-1] + dt.timedelta(i) for i in range(1, 15)}
    assert all(abs(r.quantity - per_day(r.day) * r.ARTICLE_ID) < 1e-6 for r in got)


def test_retention_counts_months_in_which_nobody_came_back(spark):
    day = lambda m: dt.date(2021, m, 9)
    rows = [("A", 1, day(1)), ("A", 1, day(1)), ("A", 2, day(1)), ("A", 1, day(4)), ("A", 3, day(3)), ("A", None, day(2)), ("A", 4, None), ("B", 1, day(4))]
    got = A.card_retention(spark.createDataFrame(rows, "DEST_SCHEMA string, LOYALTY_ID int, SALES_DATE date")).collect()
    assert sorted((r.DEST_SCHEMA, r.cohort.month, r.month.month, r.n_cards, r.n_active, r.share_active) for r in got) == [
        ("A", 1, 1, 2, 2, 1.0), ("A", 1, 3, 2, 0, 0.0), ("A", 1, 4, 2, 1, 0.5), ("A", 3, 3, 1, 1, 1.0), ("A", 3, 4, 1, 0, 0.0), ("B", 4, 4, 1, 1, 1.0)]
