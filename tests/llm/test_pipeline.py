"""The corpus pipeline on invented documents: what each stage takes out, and going on after a stop."""

from __future__ import annotations

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")


def test_every_stage_takes_effect_and_a_stopped_run_goes_on(spark, scratch, monkeypatch):
    draw = random.Random(4)
    vocabulary = ["the", "and", "of", *("".join(draw.choices("abcdefghij", k=6)) for _ in range(400))]

    def text(n: int = 120) -> str:
        return "the and of " + " ".join(draw.choices(vocabulary, k=n))

    passage = text(60)
    docs = {i: text() for i in range(60)} | {i: f"{text()} insulting" for i in range(100, 130)}
    docs |= {200: docs[3], 201: docs[3], 202: None, 203: "too short", 204: f"{text()} {passage} {text()}", 205: f"{text()} {passage} {text()}"}
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, int(i >= 100)) for i in docs if i < 200 and i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages[:3])
    cut = {r.doc_id: r.text for r in corpus_pipeline.run(spark, scratch, f"{scratch}/run").collect()}
    assert set(cut) == set(docs) - {200, 201, 202, 203}
    assert passage in cut[204] and passage not in cut[205] and cut[205][:300] == docs[205][:300]

    def again(*_):
        raise AssertionError("a finished stage ran again")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, again) for name, _ in stages[:3]] + stages[3:])
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch, f"{scratch}/run").collect()}
    clean = {i for i in cut if not 100 <= i < 130}
    assert clean <= packed and len(packed - clean) <= 3
