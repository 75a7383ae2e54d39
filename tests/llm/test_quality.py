"""The quality labels that heuristics vote for; all texts are made up here."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from landfall.llm import quality
from landfall.llm import text as T


def _made_up(n, seed):
    """Prose-like texts, of which a third have one of several defects, and whether each is good."""
    rng = random.Random(seed)
    syllables = "ba de fi go lu ma ne pi ro su ta ve wi zo ka le".split()
    word = lambda: "".join(rng.choices(syllables, k=rng.randint(1, 4)))
    texts, good = [], []
    for _ in range(n):
        sentences = [[word() for _ in range(rng.randint(6, 16))] for _ in range(rng.randint(6, 20))]
        plain = " ".join(" ".join(s).capitalize() + "." for s in sentences)
        defect = rng.randrange(9)
        made = {0: lambda: plain.upper().replace(" ", "!! "), 1: lambda: " ".join(w + rng.choice(["###", "$$$"]) for w in plain.split()),
                2: lambda: " ".join(plain.split()[:9] * 20)}.get(defect, lambda: plain)
        texts.append(made())
        good.append(defect > 2)
    return texts, np.array(good)


def _cast(texts):
    return np.concatenate([quality.votes(quality.measures(s)) for s in T.slices(pa.array(texts))])


def test_estimated_accuracies_follow_the_true_ones():
    texts, good = _made_up(1500, 5)
    cast = _cast(texts)
    assert ((cast > 0).any(axis=1) & (cast < 0).any(axis=1)).mean() > 0.2  # heuristics contradict each other
    patterns, counts = np.unique(cast, axis=0, return_counts=True)
    model = quality.estimate_votes(patterns, counts.astype(float))
    true = [((c > 0) == good)[c != 0].mean() for c in cast.T]
    assert np.abs(model.accuracy - true).max() < 0.03
    assert ((model.posterior(cast) > 0.5) == good).mean() > 0.98


def test_the_scorer_judges_texts_that_it_has_not_seen(spark):
    texts, good = _made_up(900, 6)
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id long, text string")
    got = {r.doc_id: r for r in quality.score_quality(rows, training_rows=300).collect()}
    assert len(got) == 902 and not got[900].kept and got[901].quality == 0
    assert np.mean([got[i].kept == g for i, g in enumerate(good)]) > 0.97


def test_no_text_at_all_gives_no_votes(spark):
    rows = spark.createDataFrame([(1, None, 3.0), (2, "", 4.0)], "doc_id long, text string, quality double")
    got = quality.score_quality(rows)
    assert got.columns == ["doc_id", "text", "weak_label", "quality", "kept"] and {r.quality for r in got.collect()} == {0.0}
