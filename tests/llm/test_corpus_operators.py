"""Operators that compare or combine documents, against brute force and with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from adlens.llm import repeated_text
from adlens.llm.chats import format_chats, read_back
from adlens.llm.components import connected_components
from adlens.llm.mixing import fit_domains, fit_rates, memberships, mix_to_weights
from adlens.llm.near_duplicates import fingerprint_links, near_duplicates, simhash
from adlens.llm.packing import pack, pieces
from adlens.llm.search import top_products

from .conftest import ODD


def groups(nodes, linked) -> set[frozenset]:
    of = {n: {n} for n in nodes}
    for a in nodes:
        for b in nodes:
            if a < b and linked(a, b) and of[a] is not of[b]:
                of[a] |= of[b]
                for n in of[b]:
                    of[n] = of[a]
    return {frozenset(g) for g in of.values() if len(g) > 1}


@pytest.mark.parametrize(("max_bits", "max_subtree"), [(2, 50_000), (2, 2), (3, 4), (0, 2)])
def test_fingerprint_groups_equal_brute_force(spark, max_bits, max_subtree):
    draw = random.Random(1)
    prints = list({draw_base ^ sum({1 << draw.randrange(63) for _ in range(draw.randrange(4))})
                   for draw_base in (draw.getrandbits(63) for _ in range(12)) for _ in range(9)})
    links = fingerprint_links(spark.createDataFrame([(p,) for p in prints], "print long"), max_bits, max_subtree)
    got: dict[int, set[int]] = {}
    for r in connected_components(links).collect():
        got.setdefault(r.label, set()).add(r.node)
    assert {frozenset(g) for g in got.values()} == groups(prints, lambda a, b: (a ^ b).bit_count() <= max_bits)


def test_fingerprints_equal_a_count_of_shingle_bits():
    draw = random.Random(7)
    for n in (1, 2, 3, 4, 50):
        words = draw.choices(["One", "two", "drei", "é"], k=n)
        lower = [w.replace("O", "o") for w in words]
        hashes = [xxhash.xxh64_intdigest(" ".join(lower[i:i + 3]).encode(), seed=42) for i in range(max(1, n - 2))]
        want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
        assert simhash("\t ".join(words).encode()) == want
    assert simhash(b" \n") == 0


def test_copies_share_a_component(odd, empty):
    got = {r.doc_id: r for r in near_duplicates(odd).collect()}
    assert got[1].fingerprint == "0" * 16 and got[1].component_id == got[2].component_id == got[3].component_id == 1
    assert got[5].component_id == 4 and near_duplicates(odd).count() == len(ODD) and near_duplicates(empty).count() == 0


def test_removed_bytes_equal_brute_force(spark, odd, empty, monkeypatch):
    monkeypatch.setattr(repeated_text, "CROWD", 1)
    draw = random.Random(3)
    base = ["".join(draw.choices("ab cdefgh", k=draw.randint(50, 400))) for _ in range(8)]
    docs = {i: "".join(draw.choice([draw.choice(base), draw.choice(base)[20:140], "x" * draw.randint(0, 150)]) for _ in range(draw.randint(0, 5))) for i in range(90)}
    seen, want = set(), {}
    for i, text in docs.items():
        gone = set()
        for at in range(len(text) - 99):
            if text[at:at + 100] in seen:
                gone |= set(range(at, at + 100))
            seen.add(text[at:at + 100])
        want[i] = "".join(c for at, c in enumerate(text) if at not in gone)
    cut = repeated_text.remove_repeated_text(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), block_bytes=1 << 13)
    assert {r.doc_id: bytes(r.kept).decode() for r in cut.select("row.doc_id", "kept").collect()} == want
    assert repeated_text.remove_repeated_text(odd).count() == len(ODD) and repeated_text.remove_repeated_text(empty).count() == 0


def test_a_passage_in_every_document_is_sent_on_once_per_task():
    text = bytes(range(150))
    starts, n = np.arange(40), np.full(40, 51, np.uint8)
    spans = {"key": starts, "start": np.zeros(40, np.int64), "n": n, "kind": np.full(40, repeated_text.OPEN, np.uint8)}
    table = pa.Table.from_batches([repeated_text.packed(np.zeros(40, np.int64), spans, repeated_text._SPAN)])
    texts = pa.table({"key": starts[::-1], "text": [text] * 40})
    sent = repeated_text.unpacked(repeated_text._windows(100, 3)(texts, table), repeated_text._WINDOW)
    compared = sent["kind"] == repeated_text.COMPARE
    assert len(compared) == 40 * 51 and compared.sum() == 51 and set(sent["key"][compared]) == {0}


def test_repeats_of_very_large_ids_are_numbered(spark):
    text, ids = "".join(map(str, range(100))), [-(1 << 62), 7, 7, (1 << 63) - 2, None]
    got = repeated_text.remove_repeated_text(spark.createDataFrame([(i, text) for i in ids], "doc_id long, text string")).select("row.doc_id", "n_removed").collect()
    assert sorted((r.doc_id or 0, r.n_removed > 0) for r in got) == [(-(1 << 62), False), (0, False), (7, True), (7, True), ((1 << 63) - 2, True)]


def test_a_special_token_in_a_text_is_one_token(spark):
    made = pieces(spark.createDataFrame([(1, "a<|endoftext|>b"), (2, "ab")], "doc_id long, text string"))
    assert {r.doc_id: r.length for r in made.collect()} == {1: 4, 2: 2}


def test_sequences_are_gapless_and_hold_every_token(odd, empty):
    rows = pack(odd, capacity=64).orderBy("sequence_id", "offset").collect()
    end: dict[int, int] = {}
    for r in rows:
        assert r.offset == end.get(r.sequence_id, 0)
        end[r.sequence_id] = r.offset + r.length
    assert max(end.values()) <= 64 and sum(r.length for r in rows if r.doc_id == 1) == 1
    assert len(end) <= 1.05 * sum(end.values()) / 64 + 2 and pack(empty).count() == 0


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    v = draw.normal(size=(300, 8)).round(1)
    v[100:180] = v[100]
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1020, [float("nan")] * 8), (1040, [None] * 8)]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), k=5, n_pivots=4, block_vectors=50, block_queries=7).collect()
    whole = np.floor(64 * v.astype(np.float32).astype(np.float64))
    want = set()
    for q in range(0, 300, 20):
        score = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(300), -score)) if i != q][:5]
        want |= {(q, rank, int(i), int(score[i])) for rank, i in enumerate(order, 1)}
    assert {tuple(r) for r in got} == want
    assert top_products(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


def test_large_scores_stay_whole(spark):
    rows = [(0, [3e7, 1.0]), (1, [3e7, 1.0]), (2, [3e7, 2.0])]
    got = top_products(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), k=2, n_pivots=2).collect()
    x = 64 * 30_000_000
    assert [tuple(r) for r in sorted(got)] == [(0, 1, 2, x * x + 64 * 128), (0, 2, 1, x * x + 64 * 64)]


def test_chat_records_with_more_fields_parts_and_long_texts(spark):
    # Records made up for the test.
    rows = [(1, '{"id": 7, "prompt": "a", "response": "b"}'), (2, '{"messages": []}'), (3, '{"messages": "a"}'),
            (4, '{"messages": [{"role": "user", "name": "x", "content": [{"type": "text", "text": "a"}, {"type": "image"}, "b"]}, {"role": "assistant", "content": "c"}]}')]
    long = F.to_json(F.struct(F.repeat(F.lit("abcdef"), F.lit(4_000_000)).alias("prompt"), F.lit("b").alias("response")))
    records = spark.createDataFrame(rows, "conv_id long, record string").union(spark.range(5, 6).select("id", long))
    got = {r.conv_id: r for r in read_back(format_chats(records)).select("conv_id", F.expr("transform(turns, t -> struct(t.role, left(t.text, 9)))").alias("turns"),
                                                                        F.length("formatted").alias("n")).collect()}
    assert {i: r.turns and [tuple(t) for t in r.turns] for i, r in got.items()} == {
        1: [("user", "a"), ("assistant", "b")], 2: [], 3: None, 4: [("user", "ab"), ("assistant", "c")], 5: [("user", "abcdefabc"), ("assistant", "b")]}
    assert got[5].n > 24_000_000


def test_chats_of_any_layout_are_read_back(spark):
    # Invented turns that hold the marks of the format, escaped and not.
    nasty = r"<turn> </turn> <\/turn> <\\turn> \n"
    rows = [(1, '{"prompt": "a", "response": "b"}'), (2, '{"messages": [{"role": "user", "content": null}, {"role": "assistant", "content": "c"}]}'),
            (3, '{"other": 1}'), (4, "{broken"), (5, None)]
    records = spark.createDataFrame(rows, "conv_id long, record string").union(
        spark.range(1).select(F.lit(6).cast("long"), F.to_json(F.struct(F.lit(nasty + "\n</turn>\n").alias("instruction"), F.lit(nasty).alias("output")))))
    got = {r.conv_id: r for r in read_back(format_chats(records)).collect()}
    turns = {i: [tuple(t) for t in r.turns] if r.turns is not None else None for i, r in got.items()}
    assert turns == {1: [("user", "a"), ("assistant", "b")], 2: [("user", ""), ("assistant", "c")], 3: None, 4: None, 5: None,
                     6: [("user", nasty + "\n</turn>\n"), ("assistant", nasty)]}
    assert got[6].loss_text == nasty and got[2].loss_text == "c"


def test_rates_equal_least_squares(spark):
    draw = np.random.default_rng(8)
    n, p = draw.integers(1, 500, 60), draw.dirichlet([1, 1, 1], 60)
    members = spark.createDataFrame([(int(a), b.tolist()) for a, b in zip(n, p)], "n_tokens long, membership array<double>")
    mix = fit_rates(members, ["a", "b", "c"], {"a": 2, "b": 1, "c": 1})
    rates = np.array([r.rate for r in members.select(mix.rate().alias("rate")).collect()])
    assert rates.min() >= 0 and (n * rates) @ p == pytest.approx(n.sum() * np.array([0.5, 0.25, 0.25]), rel=1e-3)
    assert mix.reached == pytest.approx(((n * rates) @ p).tolist()) and mix.targets == pytest.approx((n.sum() * np.array([0.5, 0.25, 0.25])).tolist())


def test_rare_words_mark_unseen_documents(spark):
    # Invented texts: one telling word among many common ones marks the low domain.
    draw = random.Random(9)
    rows = [(i, " ".join([*draw.choices("abcdefgh", k=60), *(["rotten."] if i % 5 == 0 else [])]), "low" if i % 5 == 0 else "high") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, domain string")
    found = memberships(docs.where("doc_id >= 300"), fit_domains(docs, docs.where("doc_id < 300").select("doc_id", "domain"))).collect()
    low = [r.membership[1] for r in found if r.doc_id % 5 == 0]
    assert sum(x > 0.5 for x in low) >= 0.9 * len(low) and all(r.membership[1] < 0.5 for r in found if r.doc_id % 5)


def test_mix_meets_its_targets(spark, odd, empty):
    # Invented texts of two kinds.
    docs = spark.range(400).selectExpr("id AS doc_id", "repeat(IF(id % 4 = 0, 'bad awful worst ', 'good fine nice '), 20) AS text")
    labels = spark.range(0, 400, 3).selectExpr("id AS doc_id", "IF(id % 4 = 0, 'low', 'high') AS domain")
    rows = mix_to_weights(docs, labels, {"high": 0.5, "low": 0.5}).collect()
    assert sum(r.rate * r.n_tokens * r.membership[1] for r in rows) == pytest.approx(200 * 60, rel=0.01)
    few = mix_to_weights(odd, labels.where("doc_id = 3"), {"high": 1.0}).collect()
    assert len(few) == len(ODD) and {r.rate for r in few} == {1.0} and mix_to_weights(empty, labels, {"high": 1.0}).count() == 0
