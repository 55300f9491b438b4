"""Token counts that follow edits without encoding the whole text again.

A text is cut into short segments at places where no token can reach across.  A segment tree per document
keeps, for every range of segments, its characters and its tokens.  An edit re-encodes the segments that it
touches, and their neighbours where the cut between them no longer holds, and corrects the sums above.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from adlens.llm.tables import rows, utf8
from adlens.llm.tokens import default_vocabulary, encoding, read_vocabulary

#: Replaces ``text[start:end]``.
Edit = tuple[int, int, str]

#: Personal data that is masked before training: e-mail addresses, telephone numbers, and runs of blanks left over from layout.
MASKS = (
    (re.compile(r"(?<![\w.+-])[\w.+-]{1,64}@[\w-]{1,63}(?:\.[\w-]{1,63}){1,8}"), "<EMAIL>"),
    (re.compile(r"(?<![\w+])\+?\d[\d ()-]{7,20}\d(?!\w)"), "<PHONE>"),
    (re.compile(r" {2,}"), " "),
)

_CUT = re.compile(r"(?<=\S)[ \n]")


def masking_edits(text: str) -> list[Edit]:
    """Edits that apply ``MASKS``, in order and without overlaps; of two that overlap, the one that starts first stays."""
    found = sorted((m.start(), m.end(), to) for pattern, to in MASKS for m in pattern.finditer(text))
    kept: list[Edit] = []
    for edit in found:
        if not kept or edit[0] >= kept[-1][1]:
            kept.append(edit)
    return kept


class TokenTree:
    """A text in segments, with the sums of characters and tokens over ranges of them.

    ``sums[1]`` covers everything, ``sums[2 * i]`` and ``sums[2 * i + 1]`` the halves of ``sums[i]``.
    ``encoded`` counts the characters that edits made it encode again.
    """

    def __init__(self, text: str, count: Callable[[str], int], segment: int = 512) -> None:
        self.count, self.encoded = count, 0
        self.segments, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + segment)
            end = cut.start() if cut else len(text)
            self.segments.append(text[at:end])
            at = end
        self.leaves = 1 << max(0, len(self.segments) - 1).bit_length()
        self.chars = [0] * self.leaves + [len(s) for s in self.segments] + [0] * (self.leaves - len(self.segments))
        self.tokens = [0] * self.leaves + [count(s) for s in self.segments] + [0] * (self.leaves - len(self.segments))
        self.segments += [""] * (self.leaves - len(self.segments))
        for i in range(self.leaves - 1, 0, -1):
            self._add_up(i)

    def _add_up(self, i: int) -> None:
        self.chars[i] = self.chars[2 * i] + self.chars[2 * i + 1]
        self.tokens[i] = self.tokens[2 * i] + self.tokens[2 * i + 1]

    @property
    def total(self) -> int:
        return self.tokens[1]

    def text(self) -> str:
        return "".join(self.segments)

    def _find(self, place: int) -> tuple[int, int]:
        """The segment that holds a place, and where in it; the end of the text belongs to its last segment."""
        i, place = 1, min(place, self.chars[1])
        while i < self.leaves:
            i *= 2
            if place >= self.chars[i] and self.chars[i + 1]:
                place -= self.chars[i]
                i += 1
        return i - self.leaves, place

    def _set(self, i: int, text: str, tokens: int) -> None:
        self.segments[i] = text
        i += self.leaves
        self.chars[i], self.tokens[i] = len(text), tokens
        while i > 1:
            i //= 2
            self._add_up(i)

    def _beside(self, i: int, step: int) -> int | None:
        i += step
        while 0 <= i < self.leaves and not self.segments[i]:
            i += step
        return i if 0 <= i < self.leaves else None

    def replace(self, start: int, end: int, by: str) -> None:
        """Put ``by`` in place of the characters from ``start`` to ``end``."""
        (first, a), (last, b) = self._find(start), self._find(end)
        text = self.segments[first][:a] + by + self.segments[last][b:]
        left, right = self._beside(first, -1), self._beside(last, 1)
        while left is not None and text and not _CUT.match(self.segments[left][-1] + text[0], 1):
            first, text = left, self.segments[left] + text
            left = self._beside(first, -1)
        while right is not None and text and not _CUT.match(text[-1] + self.segments[right][0], 1):
            last, text = right, text + self.segments[right]
            right = self._beside(last, 1)
        for i in range(first + 1, last + 1):
            if self.segments[i]:
                self._set(i, "", 0)
        self.encoded += len(text)
        self._set(first, text, self.count(text))


def _counts(vocabulary: bytes, edits: Callable[[str], list[Edit]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = ["doc_id", "n_tokens", "n_edits", "n_tokens_edited", "n_chars_encoded_again"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoding(vocabulary).encode_ordinary
        for batch in batches:
            out = []
            for doc_id, text in rows(batch, "doc_id", "text"):
                text = text.decode("utf-8", "replace")
                tree = TokenTree(text, lambda s: len(encode(s)))
                before, found = tree.total, edits(text)
                for edit in reversed(found):
                    tree.replace(*edit)
                out.append((doc_id, before, len(found), tree.total, tree.encoded))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(len(names))], names)
    return run


def count_tokens(documents: DataFrame, edits: Callable[[str], list[Edit]] = masking_edits, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document before and after its edits.

    ``edits`` gives the changes to a text, in order and without overlaps.  Returns ``doc_id, n_tokens, n_edits,
    n_tokens_edited`` and ``n_chars_encoded_again``, how much text the edits made it encode.  A null or empty text
    has no tokens.  Every row is counted by itself, so repeated rows repeat in the result.
    """
    model = read_vocabulary(vocabulary or default_vocabulary())
    return documents.select("doc_id", utf8().alias("text")).mapInArrow(
        _counts(model, edits), "doc_id long, n_tokens long, n_edits long, n_tokens_edited long, n_chars_encoded_again long")
