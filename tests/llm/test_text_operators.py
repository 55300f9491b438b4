"""Operators on single texts, against brute force and with odd rows."""

from __future__ import annotations

import random
import re

from adlens.llm.languages import identify_languages
from adlens.llm.licenses import PHRASES, scan_licenses
from adlens.llm.quality import quality
from adlens.llm.token_counts import TokenTree, count_tokens
from adlens.llm.tokens import default_vocabulary, encoding, read_vocabulary

from .conftest import ODD


def repeats(text: str) -> tuple[int, int]:
    """Words, and words in three-word windows that occur twice or more."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    places: dict[tuple[str, ...], list[int]] = {}
    for i in range(len(words) - 2):
        places.setdefault(tuple(words[i:i + 3]), []).append(i)
    return len(words), len({i + j for p in places.values() if len(p) > 1 for i in p for j in range(3)})


def test_quality_counts_equal_brute_force(spark, odd):
    draw = random.Random(1)
    made = [" ".join(draw.choices("abcd", k=draw.randint(0, 70))) for _ in range(60)]
    rows = quality(spark.createDataFrame([(t,) for t in made], "text string")).select("_row.text", "measures.*").collect()
    assert [(r.n_words, r.n_repeat_words) for r in rows] == [repeats(r.text) for r in rows]
    judged = quality(odd).collect()
    assert len(judged) == len(ODD) and not any(r.kept for r in judged)


def test_quality_rules_filter_and_accept_an_empty_table(empty, odd):
    assert quality(odd).where("kept").select("_row.*").columns == odd.columns
    assert quality(empty).count() == 0


def test_licence_phrases_equal_brute_force(spark, odd, empty):
    draw = random.Random(2)
    words = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x"]
    made = [" ".join(draw.choices(words, k=40)) + " CC-BY" * (i % 2) for i in range(80)]
    got = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")).collect()}
    for i, text in enumerate(made):
        split = re.findall("[a-z0-9]+", text.lower())
        at = [j for p in PHRASES for j in range(len(split)) if split[j:j + len(p.split())] == p.split()]
        assert (got[i].n_base, got[i].first_word, got[i].last_word) == (len(at), min(at, default=None), max(at, default=None))
    assert scan_licenses(odd).count() == len(ODD) and scan_licenses(empty).count() == 0


def test_licence_templates_are_labelled_despite_changes(spark):
    text = "Intro. Permission is hereby granted, free of charge, to any person obtaining a copy of this program and associated documentation files to deal in the software without restriction."
    row = scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row.labels == "mit" and row.base_labels == "" and 0.75 <= row.score < 1


def test_licence_variants_are_told_apart(spark):
    notices = {"This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
               "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
               "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License": "cc-by-nc-sa",
               "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License": "cc-by-nd",
               "This work is licensed under a Creative Commons Attribution 2.5 International License": "",
               "Licensed under the Apache License, Version 2.0": "apache-2.0", "Licensed under the Apache License, Version 1.1": "",
               "It is released under the MIT license": "mit", "It is not released under the MIT license": ""}
    got = scan_licenses(spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(notices.values())


def test_edited_token_counts_equal_counting_anew(odd, empty):
    encode = encoding(read_vocabulary(default_vocabulary())).encode_ordinary
    draw = random.Random(3)
    bits = ["a", "b ", " ", "\n", "'s", "12", "don't ", "é", "  ", "\t", "."]
    for _ in range(300):
        text = "".join(draw.choices(bits, k=draw.randint(0, 60)))
        tree = TokenTree(text, lambda s: len(encode(s)), draw.choice([1, 3, 8]))
        for _ in range(4):
            a = draw.randint(0, len(text))
            b, by = draw.randint(a, min(len(text), a + 9)), "".join(draw.choices(bits, k=3))
            text = text[:a] + by + text[b:]
            tree.replace(a, b, by)
            assert tree.text() == text and tree.total == len(encode(text))
    assert count_tokens(odd).count() == len(ODD) and count_tokens(empty).count() == 0


def test_languages_are_recognised(spark, odd, empty):
    # Invented sentences of two languages.
    made = [(i, t * 3, lang) for i in range(60) for t, lang in ((f"the house of the man {i} and that thing ", "en"), (f"das Haus und der Mann {i} nicht mit dem ", "de"))]
    rows = [(i, t, lang) for i, (_, t, lang) in enumerate(made)]
    got = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert {r.held_out for r in got} == {True, False} and all(r.lang_pred == rows[r.doc_id][2] for r in got)
    unknown = {r.doc_id for r in identify_languages(odd).where("lang_pred = 'und'").collect()}
    assert {1, 2, 3} <= unknown and 8 not in unknown
    assert identify_languages(empty).count() == 0
