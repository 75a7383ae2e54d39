"""Periodic runs against a comparison of every pair of words a period apart; all texts are made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from landfall.llm.periodic import Grammar, collapse, collapse_runs


def _plain(text):
    words = (text or "").split()
    runs = {}
    for q in range(1, len(words) // 3 + 1):
        at = 0
        while at < len(words) - q:
            start = at
            while at < len(words) - q and words[at] == words[at + q]:
                at += 1
            if at + q - start >= max(24, 3 * q):
                runs.setdefault((start, at + q), q)
            at += 1
    found = sorted(((s, e - s, q) for (s, e), q in runs.items()), key=lambda r: (r[0], r[2]))
    gone = {i for s, n, q in found for i in range(s + q, s + n)}
    return found, " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    rng = random.Random(4)
    texts = [None, "", " \n\t ", "a " * 23, "a " * 24, "a b " * 300, "a\fb\vc " * 9]
    for _ in range(300):
        words = [rng.choice("abcdefgh"[:rng.choice([1, 2, 8])]) for _ in range(rng.choice([24, 40, 200, 500]))]
        for _ in range(rng.randint(0, 3)):
            a = rng.randrange(len(words))
            p, end = rng.randint(1, (len(words) - a) // 3 + 1), rng.randint(a, len(words))
            words[a:end] = [words[a + i % p] for i in range(end - a)]
        texts.append(" ".join(words))
    return texts


def test_runs_and_collapsed_texts_equal_the_plain_search():
    texts = _texts()
    for text, got in zip(texts, collapse(pa.array(texts)).to_pylist()):
        assert ([(r["start"], r["length"], r["period"]) for r in got["runs"]], got["collapsed"]) == _plain(text)


def test_extensions_equal_a_plain_comparison():
    rng = random.Random(5)
    items = np.array([rng.choice([1, 1, 1, 2]) for _ in range(900)] * 2 + [0])
    a, b = np.array([sorted(rng.sample(range(len(items)), 2)) for _ in range(2000)]).T
    expected = [next(k for k in range(len(items)) if j + k == len(items) - 1 or items[i + k] != items[j + k]) for i, j in zip(a, b)]
    assert Grammar(items).extension(a, b).tolist() == expected


def test_one_very_long_text():
    row, = collapse(pa.array(["u v w x y z a b c d e " * 100_000])).to_pylist()
    assert row["runs"] == [{"start": 0, "length": 1_100_000, "period": 11}] and row["collapsed"] == "u v w x y z a b c d e"


def test_columns_and_odd_rows(spark):
    docs = spark.createDataFrame([(1, "b " * 30, 7), (1, "b " * 30, 7), (2, None, None)], "id long, text string, Runs int")
    found = collapse_runs(docs)
    assert found.columns == ["id", "text", "runs", "collapsed"]
    assert sorted(r.collapsed for r in found.collect()) == ["", "b", "b"]
    assert collapse_runs(docs.limit(0)).count() == 0
