"""Merge semantics on small hand-made inputs, checked against a file-by-file model."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from landfall.operators import merge as G

SCHEMA = "file_path string, row_index bigint, vintage date, K bigint, V string"


def _staged(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _model_insert(target, files):
    """Merge files one at a time in (vintage, path) order, inserting unmatched keys."""
    out = list(target)
    for _, _, rows in sorted(files, key=lambda f: (f[0], f[1])):
        keys = {k for k, _ in out if k is not None}
        out += [(k, v) for k, v in rows if k is None or k not in keys]
    return Counter(out)


def _model_upsert(target, files):
    latest, nulls = {}, []
    for k, v in target:
        (nulls.append((k, v)) if k is None else latest.__setitem__(k, [(k, v)]))
    for _, _, rows in sorted(files, key=lambda f: (f[0], f[1])):
        for k, v in rows:
            if k is None:
                nulls.append((k, v))
            else:
                latest[k] = [(k, v)]
    return Counter([r for rs in latest.values() for r in rs] + nulls)


def test_insert_and_upsert_case(spark):
    d1, d2 = dt.date(2021, 10, 17), dt.date(2021, 10, 18)
    staged = _staged(spark, [
        ("a", 0, d1, 1, "a"), ("a", 1, d1, 2, "b"), ("a", 2, d1, 2, "c"), ("a", 3, d1, None, "n1"),
        ("b", 0, d2, 2, "d"), ("b", 1, d2, 3, "e"), ("b", 2, d2, None, "n2"),
    ])
    existing = spark.createDataFrame([(1,)], "K bigint")
    added = G.insert_only(staged, ["K"], existing).select("K", "V").collect()
    assert Counter(map(tuple, added)) == Counter([(2, "b"), (2, "c"), (3, "e"), (None, "n1"), (None, "n2")])

    old = spark.createDataFrame([(None, None, None, 1, "old")], SCHEMA)
    new = G.upsert(staged, ["K"], old).select("K", "V").collect()
    assert Counter(map(tuple, new)) == Counter([(1, "a"), (2, "d"), (3, "e"), (None, "n1"), (None, "n2")])


def test_random_merges_match_the_file_by_file_model(spark):
    rnd = random.Random(7)
    for _ in range(5):
        files, rows = [], []
        for f in range(rnd.randint(1, 5)):
            path = f"p{rnd.randint(0, 9)}/f{f}.parquet"
            vintage = dt.date(2021, 10, rnd.randint(1, 4))
            frows = [(rnd.choice([None, 1, 2, 3, 4]), f"v{f}_{i}") for i in range(rnd.randint(0, 6))]
            files.append((vintage, path, frows))
            rows += [(path, i, vintage, k, v) for i, (k, v) in enumerate(frows)]
        staged = _staged(spark, rows) if rows else spark.createDataFrame([], SCHEMA)
        got = Counter(map(tuple, G.insert_only(staged, ["K"]).select("K", "V").collect()))
        assert got == _model_insert([], files)
        got = Counter(map(tuple, G.upsert(staged, ["K"]).select("K", "V").collect()))
        assert got == _model_upsert([], files)


def test_results_do_not_depend_on_partitioning(spark):
    d = dt.date(2021, 1, 1)
    rows = [(f"f{i % 3}", i, d, i % 5, str(i)) for i in range(60)]
    staged = _staged(spark, rows)
    a = Counter(map(tuple, G.insert_only(staged, ["K"]).collect()))
    b = Counter(map(tuple, G.insert_only(staged.repartition(7), ["K"]).collect()))
    assert a == b
