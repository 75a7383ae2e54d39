"""Mined negatives against a plain search over all pairs; all vectors are made up here."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from landfall.llm import hard_negatives
from landfall.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, score string"


def _plain(rows):
    whole = {}
    for i, vector, label, _ in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = (label, [math.floor(256 * x) for x in vector])
    out = set()
    for a, (label, v) in whole.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, (other, w) in whole.items() if i != a)
        for s, positive, _ in [r for r in scored if r[2] == label][:5]:
            found = [r for r in scored if r[2] != label and 80 * -s <= 100 * -r[0] <= 100 * -s][:5]
            out |= {(a, positive, k + 1, i, -s, -t) for k, (t, i, _) in enumerate(found)}
    return out


def _rows(n):
    rng = random.Random(n)
    # few distinct components, so that many scores tie; half of the rows share one label
    rows = [(i, [rng.choice([-0.5, 0.25, 0.5, 1.0]) for _ in range(4)], rng.choice([0, 0, 1, 2]), "x") for i in range(n)]
    return rows + [(n, None, 1, "x"), (n + 1, [1.0] * 4, None, "x"), (n + 2, [1.0, None, 1.0, 1.0], 0, "x"),
                   (n + 3, [1.0, float("nan"), 1.0, 1.0], 0, "x"), (n + 4, [float("inf")] * 4, 0, "x"), (n + 5, [], 0, "x")]


def test_negatives_equal_a_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 7)  # several blocks of anchors
    rows = _rows(300)
    got = [tuple(r) for r in mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) > 100
    assert set(got) == _plain(rows)


def test_repeated_rows_count_once_and_no_rows_give_none(spark):
    rows = _rows(60)
    once = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") % 10 == 0)
    twice = mine_hard_negatives(spark.createDataFrame(rows * 2, SCHEMA), F.col("vec_id") % 10 == 0)
    assert sorted(once.collect()) == sorted(twice.collect())
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), F.col("vec_id") % 10 == 0).count() == 0
