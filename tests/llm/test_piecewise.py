"""Piecewise fingerprints: edit distances against a plain table, and likeness of edited texts made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from landfall.llm.piecewise import edit_distances, fingerprints, likeness, likenesses, with_fingerprints

SYLLABLES = [a + b for a in "bdfglmnprstvwz" for b in "aeiou"]


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        new = [i]
        for j, y in enumerate(b, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
        row = new
    return row[-1]


def test_edit_distances_equal_the_plain_table():
    rng = random.Random(1)
    sides = [["".join(rng.choice("abc") for _ in range(rng.choice([0, 1, 5, 63, 64]))) for _ in range(200)] for _ in range(2)]
    rows = [np.array([[ord(c) for c in x.ljust(64)] for x in side], np.uint16) for side in sides]
    sizes = [np.array([len(x) for x in side]) for side in sides]
    assert edit_distances(rows[0], sizes[0], rows[1], sizes[1]).tolist() == [_distance(a, b) for a, b in zip(*sides)]


def _texts():
    rng = random.Random(2)
    return [" ".join("".join(rng.choices(SYLLABLES, k=3)) for _ in range(n)) for n in (3, 12, 60, 300, 900, 5_000, 200_000) for _ in range(5)]


def test_edited_texts_stay_alike_and_others_do_not():
    texts = _texts()
    edits = {"end": [t[:len(t) * 3 // 4] + u[len(t) * 3 // 4:len(t)] for t, u in zip(texts, texts[1:] + texts[:1])],
             "middle": [t[:len(t) // 2] + "#" + t[len(t) // 2:] for t in texts],
             "begin": ["New first words. " + t for t in texts]}
    own = fingerprints(pa.array(texts))
    for name, edited in edits.items():
        near = likenesses(own, fingerprints(pa.array(edited)))
        assert near[5:].min() > 0.5 and near.mean() > 0.65, (name, near)
    other = likenesses(own, fingerprints(pa.array(texts[7:] + texts[:7])))
    assert other[10:].max() < 0.2


def test_fingerprints_depend_on_the_text_alone():
    texts = _texts() + ["", None, "a", "Ed " * 700, "é" * 300, "a\nb", "x" * 3_000_000]
    order = random.Random(3).sample(range(len(texts)), len(texts))
    own = fingerprints(pa.array(texts)).to_pylist()
    again = fingerprints(pa.array([texts[i] for i in order])).to_pylist()
    assert again == [own[i] for i in order]
    assert own[-7] == own[-6] == "0::" and all(len(f) <= 3 + 4 * 64 + 1 for f in own)
    assert (likenesses(pa.array(own), pa.array(own)) == 1).all()


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "some words here", "old"), (2, None, None), (2, None, None)], "id long, text string, Fingerprint string")
    found = with_fingerprints(docs)
    assert found.columns == ["id", "text", "fingerprint"]
    near = found.select(likeness(F.col("fingerprint"), F.col("fingerprint")).alias("a"), likeness(F.col("fingerprint"), F.lit("0::")).alias("b")).collect()
    assert sorted(map(tuple, near)) == [(1.0, 0.0), (1.0, 1.0), (1.0, 1.0)]
    assert with_fingerprints(docs.limit(0)).count() == 0
