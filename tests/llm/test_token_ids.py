"""Token ids of whole texts, cut into chunks or not, against the tokenizer itself."""

from __future__ import annotations

import random

from adlens.llm.token_ids import decode, encode
from adlens.llm.tokens import default_vocabulary, encoding, read_vocabulary

from .conftest import ODD

#: Bits of made-up texts: blanks of many kinds, contractions, long runs, signs of several scripts.
BITS = ["a", "b ", " ", "  \n", "'s", "12", "don't ", "é", "\t", ".", "　", "\x1f", "中文", "\U0001f600", "''", "x" * 40, " " * 30, "=" * 25]


def test_chunks_give_the_ids_of_the_whole_text(spark):
    draw, encode_whole = random.Random(5), encoding(read_vocabulary(default_vocabulary())).encode_ordinary
    made = ["".join(draw.choices(BITS, k=draw.randint(0, 200))) for _ in range(150)]
    table = spark.createDataFrame([*enumerate(made), (0, made[0])], "doc_id long, text string")
    rows = decode(encode(table, chunk=40, overlap=15)).collect()
    assert len(rows) == 151
    for r in rows:
        assert list(r.ids) == encode_whole(made[r.doc_id]) and bytes(r.decoded).decode() == made[r.doc_id]


def test_odd_texts_survive(odd, empty):
    rows = decode(encode(odd, chunk=1000, overlap=100)).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in rows) == sorted((i or 0, t or "") for i, t in ODD)
    assert encode(empty).count() == 0
