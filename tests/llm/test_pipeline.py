"""The corpus pipeline over a few documents (all made up here)."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from landfall.llm.frames import stored_folders

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, letters, n=60):
    return " ".join("".join(rng.choices(letters, k=rng.randint(3, 9))) for _ in range(n))


def test_stages_keep_clean_documents_and_drop_what_the_last_one_stored(spark, workdir):
    rng = random.Random(5)
    clean = {i: _prose(rng, "abcdefgh" if i % 2 else "qrstuvwx") for i in range(1, 21)}
    passage = _prose(rng, "abcdefgh", 30)
    odd = {21: clean[1], 22: passage + " " + _prose(rng, "abcdefgh"), 23: None, 24: "", 25: "12 34"}
    rows = [(i, t, "ab"[i % 2], None, None) for i, t in (clean | odd).items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([("b1", passage)], "item_id string, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    docs = spark.read.parquet(os.path.join(workdir, "documents.parquet"))
    others, of_last = set(stored_folders()), set()
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        result, out = stage(spark, docs, workdir), os.path.join(workdir, str(number))
        if number < len(corpus_pipeline.STAGES) - 1:
            assert result.schema.names == docs.schema.names, name
        result.write.parquet(out)
        assert not any(os.path.exists(f) for f in of_last), name
        of_last = set(stored_folders()) - others
        docs = spark.read.parquet(out)
    assert {r.doc_id for r in docs.select("doc_id").distinct().collect()} == set(clean)


def test_whole_run_gives_the_packed_pieces(spark, workdir):
    rng = random.Random(6)
    rows = [(i, _prose(rng, "abcdefgh"), "a", None, None) for i in range(1, 6)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(os.path.join(workdir, "documents.parquet"))
    spark.createDataFrame([], "item_id string, text string").write.parquet(os.path.join(workdir, "benchmark.parquet"))
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, workdir).collect()) == [1, 2, 3, 4, 5]
