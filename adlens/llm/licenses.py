"""Licence texts inside documents, found with one suffix automaton of all licence templates.

The automaton accepts every run of words that occurs in any template.  Reading a document word by word
gives, at each place, the longest run ending there that some template holds.  Long runs that follow one
another in a document and in a template are chained, and the share of the template they cover decides
on its label.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.tables import rows, utf8

#: Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Opening words of common licence notices, by label.
TEMPLATES = (
    ("apache-2.0", "licensed under the apache license version 2 0"),
    ("apache-2.0", "you may not use this file except in compliance with the license you may obtain a copy of the license at"),
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
            "documentation files to deal in the software without restriction"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that "
            "the following conditions are met"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"),
    ("gpl", "licensed under the gnu general public license version 3"),
    ("cc-by", "this work is licensed under a creative commons attribution 4 0 international license"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
)

#: Words that make a licence another one, with what they add to its label.
VARIANTS = {"noncommercial": "nc", "commercial": "nc", "nc": "nc", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd", "nd": "nd",
            "sharealike": "sa", "alike": "sa", "sa": "sa", "lesser": "lesser", "affero": "affero"}
#: Words shortly before a notice that deny it.
DENIALS = frozenset({"not", "never", "isn", "wasn", "aren", "no"})

#: Maps ASCII capitals to small letters and every other byte that is not part of a word to a space.
_WORD_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: bytes) -> list[bytes]:
    """Lower-case words: runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_WORD_BYTES).split()


@dataclass
class Automaton:
    """A generalised suffix automaton over words.

    ``ends[state]`` lists ``(template, last word)`` of the places where the state's runs end, and
    ``phrases[state]`` the templates that are whole suffixes of its runs, as ``(template, length)``.
    """

    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    ends: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])
    phrases: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])

    def _state(self, length: int, steps: dict[bytes, int], link: int) -> int:
        for column, value in ((self.steps, steps), (self.link, link), (self.length, length), (self.ends, []), (self.phrases, [])):
            column.append(value)
        return len(self.steps) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state for the run of ``before`` plus ``word``, made by splitting if longer runs share it."""
        state = self.steps[before][word]
        if self.length[state] == self.length[before] + 1:
            return state
        copy = self._state(self.length[before] + 1, dict(self.steps[state]), self.link[state])
        self.link[state] = copy
        while before >= 0 and self.steps[before].get(word) == state:
            self.steps[before][word] = copy
            before = self.link[before]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.steps[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, {}, 0)
        while last >= 0 and word not in self.steps[last]:
            self.steps[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    @classmethod
    def of(cls, templates: list[list[bytes]]) -> Automaton:
        made = cls()
        for template in templates:
            last = 0
            for word in template:
                last = made._extend(last, word)
        for t, template in enumerate(templates):
            state = 0
            for place, word in enumerate(template):
                state = above = made.steps[state][word]
                while above > 0:
                    made.ends[above].append((t, place))
                    above = made.link[above]
            made.phrases[state].append((t, len(template)))
        for state in sorted(range(1, len(made.steps)), key=made.length.__getitem__):
            made.phrases[state] += made.phrases[made.link[state]]
        return made

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """``(place, state, length)`` of the longest run ending at each place where there is one."""
        steps, link, length = self.steps, self.link, self.length
        state = run = 0
        for place, word in enumerate(words):
            to = steps[state].get(word)
            while to is None and state:
                state = link[state]
                run = length[state]
                to = steps[state].get(word)
            if to is not None:
                state, run = to, run + 1
                yield place, state, run


def _chained(found: list[tuple[int, int, int]], automaton: Automaton, sizes: list[int], least: int, gap: int) -> dict[int, tuple[float, int, int]]:
    """The largest share of each template that a chain of runs of ``least`` words or more covers, with its first and last place.

    A run continues a chain when it starts within ``gap`` words of it and further on in the template.
    """
    open_chains: dict[int, tuple[int, int, int, int]] = {}
    best: dict[int, tuple[float, int, int]] = {}
    for i, (place, state, run) in enumerate(found):
        if run < least or i + 1 < len(found) and found[i + 1][0] == place + 1 and found[i + 1][2] == run + 1:
            continue
        ends: dict[int, list[int]] = {}
        for t, end in automaton.ends[state]:
            ends.setdefault(t, []).append(end)
        for t, places in ends.items():
            at, upto, covered, start = open_chains.get(t, (-gap - 1, -1, 0, 0))
            later = [e for e in places if e > upto] if place - run - at <= gap else []
            end = min(later or places)
            covered, start = (covered + min(run, end - upto), start) if later else (run, place - run + 1)
            open_chains[t] = (place, end, covered, start)
            best[t] = max(best.get(t, (0.0, 0, 0)), (covered / sizes[t], start, place))
    return best


def _variant(label: str, template: list[bytes], words: list[bytes], start: int, end: int) -> str | None:
    """The label of a notice at ``words[start:end + 1]``; None if it is denied or names another version."""
    found = {w.decode("utf-8", "replace") for w in words[start:end + 1]}
    known = {w.decode() for w in template}
    if DENIALS & {w.decode("utf-8", "replace") for w in words[max(0, start - 3):start]} or any(w.isdigit() and w not in found for w in known):
        return None
    added = {VARIANTS[w] for w in found & VARIANTS.keys()} - {VARIANTS[w] for w in known & VARIANTS.keys()}
    return "-".join([label, *sorted(added)])


def _scanner(phrases: dict[str, str], templates: tuple[tuple[str, str], ...], share: float, least: int, gap: int) -> Callable:
    texts = [words_of(t.encode()) for t in [*phrases, *(t for _, t in templates)]]
    labels, n_phrases, sizes = [*phrases.values(), *(label for label, _ in templates)], len(phrases), [len(t) for t in texts]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = Automaton.of(texts)
        for batch in batches:
            out = []
            for doc_id, text in rows(batch, "doc_id", "text"):
                words = words_of(text)
                found = list(automaton.matches(words))
                named = [(t, place - n + 1) for place, state, length in found for t, n in automaton.phrases[state] if t < n_phrases and n <= length]
                covered = _chained(found, automaton, sizes, least, gap)
                base = {labels[t] for t, _ in named}
                more = {_variant(labels[t], texts[t], words, a, b) for t, (x, a, b) in covered.items() if t >= n_phrases and x >= share} - {None}
                starts = [start for _, start in named]
                out.append((doc_id, len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(base)),
                            ",".join(sorted(base | more)), 1.0 if base else min(1.0, max((x for x, _, _ in covered.values()), default=0.0))))
            columns = zip(*out, strict=True) if out else [()] * len(_RESULT)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _RESULT, strict=True)], schema=_RESULT)
    return run


_RESULT = pa.schema([*((c, pa.int64()) for c in ("doc_id", "n_words", "n_base", "first_word", "last_word")),
                     ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64())])


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  share: float = 0.75, least: int = 3, gap: int = 20) -> DataFrame:
    """Label every document with the licences it states.

    ``phrases`` count wherever their words stand together: ``n_base`` places, ``first_word`` and
    ``last_word`` the smallest and largest start (null without one), ``base_labels`` their labels.
    ``labels`` adds those of templates of which a chain covers ``share`` or more.  Words that set a variant apart are
    added to the label (``cc-by-nc-sa``); a notice of another version, or one denied by "not", gives none.  ``score`` is the
    largest covered share, 1 with a phrase.  A null or empty text has no words and no labels.  Rows are
    scanned one by one, so repeated rows repeat in the result; other columns are not read.
    """
    return documents.select("doc_id", utf8().alias("text")).mapInArrow(
        _scanner(phrases, templates, share, least, gap),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")
