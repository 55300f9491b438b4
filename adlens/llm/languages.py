"""Language of a text by prediction by partial matching over bytes.

One context tree per language counts which byte follows the last three, two, one or no bytes.  A byte
that a context never saw is coded by an escape and the next shorter context, without the bytes that the
longer one has ruled out.  The counts are frozen after training, so the exact code length of every byte
after every context is one number in a table, and the language with the shortest total code wins.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import rows, utf8

#: What stands before a text.
START = b"   "
#: Bytes scored at a time.
CHUNK = 1 << 20
UNKNOWN = "und"


def _grams(text: bytes) -> np.ndarray:
    """Each byte with the three before it, as one number."""
    b = np.frombuffer(START + text, np.uint8).astype(np.uint32)
    return b[:-3] << 24 | b[1:-2] << 16 | b[2:-1] << 8 | b[3:]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for lang, text in rows(batch, "lang", "text"):
            texts.setdefault(lang, []).append(_grams(text.lower()))
        for lang, grams in texts.items():
            gram, n = np.unique(np.concatenate(grams), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(gram)), pa.array(gram.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])


@dataclass(frozen=True)
class ByteModel:
    """``bits[node_of[context] * 256 + byte, i]`` is the code length of a byte in language i."""

    languages: list[str]
    node_of: np.ndarray
    bits: np.ndarray

    def score(self, text: bytes) -> tuple[str, float]:
        """The language with the shortest code and its share of the probability of the text."""
        total = np.zeros(len(self.languages))
        text = text.lower()
        for at in range(0, len(text), CHUNK):
            grams = _grams(text[at:at + CHUNK])
            total += self.bits[self.node_of[grams >> 8] * np.int64(256) + (grams & 255)].sum(axis=0, dtype=np.float64)
        best = int(total.argmin())
        return self.languages[best], float(1 / np.exp2(np.minimum(total[best] - total, 0)).sum())


def _probabilities(counts: dict[int, np.ndarray], shorter: np.ndarray, contexts: np.ndarray) -> np.ndarray:
    """Probabilities after each of ``contexts``, given those after their shorter contexts."""
    out = shorter.copy()
    for i, context in enumerate(contexts.tolist()):
        n = counts.get(context)
        if n is None:
            continue
        seen = n > 0
        total, kinds = n.sum(), seen.sum()
        rest = shorter[i][~seen].sum()
        out[i] = np.where(seen, n / (total + kinds), shorter[i] * (kinds / (total + kinds) / rest)) if rest > 0 else n / total
    return out


def build_model(languages: list[str], index: np.ndarray, gram: np.ndarray, n: np.ndarray, max_contexts: int) -> ByteModel:
    """Freeze the trees: ``n[i]`` times, language ``index[i]`` had the four bytes ``gram[i]``."""
    if not languages:
        return ByteModel([], np.empty(0, np.int32), np.empty((0, 0), np.float32))
    sums: list[list[dict[int, np.ndarray]]] = []
    for i in range(len(languages)):
        trees = []
        for order in range(4):
            own, weight = gram[index == i], n[index == i]
            code, inverse = np.unique(own & ((1 << 8 * (order + 1)) - 1), return_inverse=True)
            total = np.bincount(inverse, weight, len(code))
            context, first = np.unique(code >> 8, return_index=True)
            tree = {}
            for c, a, b in zip(context.tolist(), first, [*first[1:], len(code)], strict=True):
                row = np.zeros(256)
                row[code[a:b] & 255] = total[a:b]
                tree[c] = row
            if order == 3:
                kept = sorted(tree, key=lambda c: (-tree[c].sum(), c))[:max_contexts]
                tree = {c: tree[c] for c in kept}
            trees.append(tree)
        sums.append(trees)
    levels = [np.array(sorted(set().union(*(trees[order] for trees in sums))), np.int64) for order in range(4)]
    start = np.cumsum([0, *(len(x) for x in levels)])
    node_of = np.zeros(1 << 24, np.int32)
    for order in (1, 2, 3):
        step = 1 << 8 * order
        view = node_of.reshape(-1, step)
        view[:, levels[order]] = start[order] + np.arange(len(levels[order]))
    bits = np.empty((start[-1], 256, len(languages)), np.float32)
    for i, trees in enumerate(sums):
        shorter = _probabilities(trees[0], np.full((1, 256), 1 / 256), levels[0])
        bits[:1, :, i] = -np.log2(shorter)
        known = {0: shorter[0]}
        for order in (1, 2, 3):
            below = (1 << 8 * (order - 1)) - 1
            base = np.array([known[c & below] for c in levels[order].tolist()]).reshape(-1, 256)
            p = _probabilities(trees[order], base, levels[order])
            bits[start[order]:start[order + 1], :, i] = -np.log2(p)
            known = dict(zip(levels[order].tolist(), p, strict=True))
    return ByteModel(languages, node_of, bits.reshape(-1, len(languages)))


def train(labelled: DataFrame, max_documents: int = 2000, max_contexts: int = 3000) -> ByteModel:
    """Fit one tree per value of ``lang`` from ``doc_id, text, lang``.

    At most about ``max_documents`` documents of each language are used, chosen by a hash of doc_id, and
    the ``max_contexts`` most frequent three-byte contexts of each language are kept.  Both bound the
    model, whatever the size of the corpus.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    limit = F.lit(0)
    for lang, size in sizes.items():
        limit = F.when(F.col("lang") == lang, F.lit(min(1_000_000, math.ceil(1_000_000 * max_documents / size)))).otherwise(limit)
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    counts = (sample.select("lang", utf8().alias("text")).mapInArrow(_count, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas().sort_values(["lang", "gram"]))
    languages = sorted(counts["lang"].unique())
    return build_model(languages, np.searchsorted(languages, counts["lang"]), counts["gram"].to_numpy(np.int64), counts["n"].to_numpy(), max_contexts)


def _predict(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            out = [model.score(text) if letters and model.languages else (UNKNOWN, 0.0) for text, letters in rows(batch, "text", "has_letter")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("held_out"), pa.array([x for x, _ in out], pa.string()),
                                              pa.array([x for _, x in out], pa.float64())], ["doc_id", "held_out", "lang_pred", "score"])
    return run


def held_out() -> Column:
    """One document in three, by the checksum of its doc_id; these never take part in training."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))


def identify_languages(documents: DataFrame, max_documents: int = 2000, max_contexts: int = 3000) -> DataFrame:
    """Predict the language of every document from its text, after training on those not held out.

    Returns ``doc_id, held_out, lang_pred, score``; the score is the share of the winning language in
    the probability that all trees give the text.  A text that is null or has no letter is ``und`` with
    score 0, as is every text when no row has a language to learn from.  Repeated rows get equal
    results and equal codes go to the alphabetically first language.
    """
    marked = documents.select("doc_id", "text", "lang", held_out().alias("held_out"))
    model = train(marked.where("NOT held_out"), max_documents, max_contexts)
    shared = documents.sparkSession.sparkContext.broadcast(model)
    return (marked.select("doc_id", "held_out", utf8().alias("text"), F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
            .mapInArrow(_predict(shared), "doc_id long, held_out boolean, lang_pred string, score double"))
