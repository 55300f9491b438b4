"""Ranked search by words against scoring every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from adlens.llm.lexical_search import search


def words(text: str | None) -> list[str]:
    return re.findall("[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    found = [(i, words(t)) for i, t in docs]
    n, total, df = sum(bool(w) for _, w in found), sum(len(w) for _, w in found), Counter(t for _, w in found for t in set(w))
    want = set()
    for item, text in items:
        scores = []
        for i, w in found:
            tf, m = Counter(w), 75 + 25 * len(w) * n // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10 ** 9 * tf[t] // (1000 * tf[t] + 12 * m)) for t in words(text) if tf[t])
            scores += [(-score, i)] if score else []
        want |= {(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)}
    return want


@pytest.mark.parametrize("places", [1 << 16, 8])
def test_ranks_equal_scoring_every_document(spark, places):
    draw = random.Random(6)
    vocabulary = ["Éa", "éa", *(f"W{i}" for i in range(60))]
    docs = [(i, draw.choice([None, "", "w1 w1"] + [" ".join(draw.choices(vocabulary, k=draw.randint(1, 80)))] * 9)) for i in range(300)]
    docs += [(1000 + i, docs[7][1]) for i in range(40)]
    items = [(i, " ".join(draw.choices(vocabulary, k=12))) for i in range(9)] + [(20, None), (21, "unheard-of"), (22, "w1 w1 w2")]
    got = search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), k=7, block_items=5, places=places)
    assert {tuple(r) for r in got.collect()} == ranked(docs, items, 7)


def test_odd_tables(spark, odd, empty):
    items = spark.createDataFrame([(1, "two"), (1, "two"), (None, "the")], "item_id long, text string")
    assert [r.doc_id for r in search(odd, items).where("item_id = 1").orderBy("rank").collect()] == [None, 4, 4, 5]
    assert search(odd, items).where("item_id IS NULL").count() == 1
    assert search(empty, items).count() == search(odd, items.limit(0)).count() == 0
