"""Analyses over time against plain models; all rows are made up here, with ties, nulls and one very common article."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal
from itertools import combinations

from landfall.operators import analysis as A

LINES = "DEST_SCHEMA string, SALES_ID int, ARTICLE_ID int, AMOUNT decimal(12,2), PRICE decimal(12,2), CANCELED string"


def _lines(rng, n):
    money = lambda: rng.choice([None, Decimal(rng.randint(1, 900)) / 100])
    return [(rng.choice("AB"), rng.choice([None, *range(40)]), rng.choice([None, 7, 7, 7, *range(12)]), money(), money(),
             rng.choice([None, "False", "False", "True"])) for _ in range(n)]


def test_margin_takes_the_costs_of_the_day(spark):
    rng = random.Random(1)
    day = lambda: dt.date(2021, 10, 25) + dt.timedelta(rng.randint(0, 12))
    lines = _lines(rng, 600)
    sales = {(s, i): rng.choice([None, day(), day()]) for s in "AB" for i in range(35)}
    articles = [(rng.choice([None, *range(11)]), day(), rng.choice("xy"), i, rng.choice([None, 1, 2]),
                 rng.choice([None, *[Decimal(rng.randint(1, 300)) / 100] * 4]), Decimal("0.10")) for i in range(60)]
    want = defaultdict(lambda: [0, 0, Decimal(0), Decimal(0)])
    for schema, sale, article, amount, price, canceled in lines:
        if canceled == "True" or (schema, sale) not in sales:
            continue
        sold = sales[schema, sale]
        found = [a for a in articles if article is not None and a[0] == article and sold and a[1] <= sold]
        last = max(found, key=lambda a: a[1:4]) if found else (None,) * 7
        group = want[schema, sold and sold.replace(day=1), last[4]]
        group[0] += 1
        if None in (amount, price, last[5]):
            group[1] += 1
        else:
            group[2] += price
            group[3] += amount * (last[5] + last[6])
    got = A.margin_as_sold(
        spark.createDataFrame(lines, LINES), spark.createDataFrame([(*k, d) for k, d in sales.items()], "DEST_SCHEMA string, SALES_ID int, SALES_DATE date"),
        spark.createDataFrame(articles, "ARTICLE_ID int, vintage date, file_path string, row_index int, PRODUCT_GROUP int, "
                                        "PURCHASE_PRICE decimal(12,2), DISTRIBUTION_COST decimal(12,2)")).collect()
    assert {(r.DEST_SCHEMA, r.month, r.PRODUCT_GROUP): [r.n_lines, r.n_uncosted, r.revenue, r.cost] for r in got} == dict(want)
    assert len(got) == len(want) and all(r.margin == r.revenue - r.cost for r in got)


def test_pairs_equal_a_count_over_all_baskets(spark):
    lines = _lines(random.Random(2), 500)
    baskets = defaultdict(set)
    for schema, sale, article, _, _, canceled in lines:
        if canceled != "True" and sale is not None and article is not None:
            baskets[schema, sale].add(article)
    want = {}
    for schema in "AB":
        sets = [b for (s, _), b in baskets.items() if s == schema]
        n = lambda *items: sum(b.issuperset(items) for b in sets)
        for a, b in combinations(range(12), 2):
            if n(a, b) * 5 >= len(sets) and n(a, b) * len(sets) > n(a) * n(b):
                want[schema, a, b] = (n(a, b), n(a), n(b), n(a, b) * len(sets) / (n(a) * n(b)))
    got = A.bought_together(spark.createDataFrame(lines, LINES), one_in=5).collect()
    assert want and {(r.DEST_SCHEMA, r.article_a, r.article_b): (r.n_together, r.n_a, r.n_b, r.lift) for r in got} == want


def test_a_pair_in_exactly_the_least_share_of_receipts_counts(spark):
    lines = [("A", 0, a, None, None, None) for a in (1, 2)] + [("A", i, 3, None, None, None) for i in range(1, 10)]
    pairs = lambda n: [(r.article_a, r.article_b) for r in A.bought_together(spark.createDataFrame(lines, LINES), one_in=n).collect()]
    assert pairs(10) == [(1, 2)] and pairs(9) == []


def test_revenue_as_closed_and_as_restated(spark):
    rng = random.Random(3)
    close = lambda month: dt.datetime.combine((month + dt.timedelta(31)).replace(day=5), dt.time(4))
    moments = [close(dt.date(2021, m, 1)) + dt.timedelta(microseconds=u) for m in (8, 9, 10) for u in (0, 1)] + [dt.datetime(2021, 9, 20)]
    rows = [(rng.choice("AB"), rng.choice([None, *range(30)]), rng.choice([None, dt.date(2021, rng.randint(8, 10), 9)]),
             rng.choice([None, Decimal(1), Decimal(2)]), dt.date(2021, 11, rng.randint(1, 3)), rng.choice("xy"), i, rng.choice(moments)) for i in range(300)]

    def state(at):
        out = {}
        for r in sorted(rows, key=lambda r: r[4:7]):
            if r[1] is not None and r[7] <= at:
                out[r[:2]] = (r[2] and r[2].replace(day=1), r[3])
        return out

    want, final = {}, state(dt.datetime.max)
    for month in (dt.date(2021, m, 1) for m in (8, 9, 10)):
        closed = state(close(month))
        for schema in "AB":
            mine = {k: p for k, (m, p) in final.items() if k[0] == schema and m == month}
            then = [p for k, (m, p) in closed.items() if k[0] == schema and m == month]
            if mine or then:
                want[schema, month] = (sum(p or 0 for p in then), sum(p or 0 for p in mine.values()), sum(k not in closed for k in mine),
                                       sum(k in closed and closed[k][1] != p for k, p in mine.items()))
    got = A.restated_revenue(spark.createDataFrame(rows, "DEST_SCHEMA string, SALES_ID int, SALES_DATE date, PRICE decimal(12,2), "
                                                         "vintage date, file_path string, row_index int, landed_at timestamp_ntz")).collect()
    assert {(r.DEST_SCHEMA, r.month): (r.closed_revenue, r.final_revenue, r.n_late, r.n_corrected) for r in got} == want
