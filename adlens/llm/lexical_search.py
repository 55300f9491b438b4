"""Exact ranked search by words, with upper bounds from hashed sketches.

What a word adds to a document's score is its impact in the document times its weight in the corpus.  A sketch holds, at
the hash of every word, the largest impact that falls there.  Looking up the words of a query in the sketch can only
give too much, so it bounds the score from above.  One matrix product bounds a batch of documents for all queries;
documents are then scored exactly from the highest bound down, until no bound reaches the k-th score found.
"""

from __future__ import annotations

import math
import re
from bisect import insort
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import utf8

#: A term, in UTF-8 bytes: letters and digits, and everything beyond ASCII.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Sketch values held at a time.
SKETCH_VALUES = 1 << 23

Batches = Iterator[pa.RecordBatch]


def terms(text: bytes) -> list[bytes]:
    """The terms of a text in order, with A to Z in lower case."""
    return _TERM.findall(text.lower())


def _counted(vocabulary: frozenset[bytes]) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        holding, documents, total = Counter(), 0, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                found = terms(text)
                documents, total = documents + bool(found), total + len(found)
                holding.update(vocabulary.intersection(found))
        yield pa.RecordBatch.from_arrays([pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()], pa.int64()), pa.array([total] + [0] * len(holding), pa.int64())],
                                         ["term", "documents", "occurrences"])
    return run


def impacts(tf: np.ndarray, length: np.ndarray, documents: int, occurrences: int) -> np.ndarray:
    """What a term that occurs ``tf`` times in a document of ``length`` terms adds for each unit of its weight."""
    return 1_000_000_000 * tf // (1000 * tf + 12 * (75 + 25 * length * documents // occurrences))


def _best(queries: list[dict[bytes, int]], documents: int, occurrences: int, k: int, places: int) -> Callable[[Batches], Batches]:
    """The k best documents of a task for each query, a query being its terms with their weights."""
    def run(batches: Batches) -> Batches:
        place = np.full(places, -1)
        used = sorted({hash(t) % places for q in queries for t in q})
        place[used] = np.arange(len(used))
        lookups = np.zeros((len(used), len(queries)), np.float32)
        for i, query in enumerate(queries):
            for term, weight in query.items():
                lookups[place[hash(term) % places], i] += weight
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        floor = np.ones(len(queries))
        step = max(1, SKETCH_VALUES // max(len(used), len(queries), 1))

        def score(query: dict[bytes, int], counts: Counter, length: int) -> int:
            held = [(weight, counts[term]) for term, weight in query.items() if term in counts]
            weight, tf = np.array(held, np.int64).reshape(-1, 2).T
            return int(weight @ impacts(tf, np.int64(length), documents, occurrences))

        def look(doc_ids: list[int | None], texts: list[bytes]) -> None:
            found = [terms(text) for text in texts]
            counts, lengths = [Counter(f) for f in found], np.array([len(f) for f in found], np.int64)
            sizes = np.array([len(c) for c in counts])
            row = np.repeat(np.arange(len(texts)), sizes)
            at = place[np.fromiter((hash(t) % places for c in counts for t in c), np.int64, sizes.sum())]
            tf = np.fromiter((n for c in counts for n in c.values()), np.int64, sizes.sum())
            row, at, tf = row[at >= 0], at[at >= 0], tf[at >= 0]
            sketch = np.zeros((len(texts), len(used)), np.float32)
            np.maximum.at(sketch, (row, at), impacts(tf, lengths[row], documents, occurrences).astype(np.float32))
            # Single precision may round a sum down by a few parts in a million.
            bounds = (sketch @ lookups).astype(np.float64)
            bounds += (bounds > 0) * (1e-5 * bounds + 1)
            for i in np.flatnonzero((bounds >= floor).any(axis=0)).tolist():
                near = np.flatnonzero(bounds[:, i] >= floor[i])
                for d in near[np.argsort(-bounds[near, i], kind="stable")].tolist():
                    if bounds[d, i] < floor[i]:
                        break
                    points = score(queries[i], counts[d], lengths[d])
                    if points > 0:
                        insort(best[i], (-points, doc_ids[d] is not None, doc_ids[d] or 0))
                        del best[i][k:]
                        if len(best[i]) == k:
                            floor[i] = -best[i][-1][0]

        for batch in batches:
            for start in range(0, len(batch), step):
                part = batch.slice(start, step)
                look(part.column("doc_id").to_pylist(), part.column("text").to_pylist())
        out = [(i, doc_id if known else None, -points) for i, found in enumerate(best) for points, known, doc_id in found]
        yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in out], pa.int64()) for c in range(3)], ["query", "doc_id", "score"])
    return run


def _search_block(texts: DataFrame, items: list[tuple[int, Counter]], k: int, places: int) -> DataFrame:
    vocabulary = frozenset(t for _, counts in items for t in counts)
    stats = texts.mapInArrow(_counted(vocabulary), "term binary, documents long, occurrences long").groupBy("term").agg(F.sum("documents"), F.sum("occurrences")).collect()
    documents, occurrences = next(((n, total) for term, n, total in stats if term is None), (0, 0))
    weight = {bytes(term): math.floor(1000 * math.log((2 * documents + 2) / (2 * df + 1))) for term, df, _ in stats if term is not None}
    queries = [{t: n * weight[t] for t, n in counts.items() if weight.get(t)} for _, counts in items]
    found = texts.mapInArrow(_best(queries, documents, occurrences, k, places), "query long, doc_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))
    ids = F.array(*(F.lit(item_id).cast("long") for item_id, _ in items))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(F.get(ids, F.col("query").cast("int")).alias("item_id"), "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, k: int = 20, block_items: int = 1024, places: int = 1 << 16) -> DataFrame:
    """The k documents that match each item best: ``item_id, rank, doc_id, score``, ranks from 1, only scores above 0.

    A term that occurs tf times in a document of n terms adds ``w * ((1000000000 * tf) div (1000 * tf + 12 * m))`` for each
    time that the item holds it, with ``m = 75 + (25 * n * N) div L`` and ``w = floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``.  N
    documents hold terms, L in all; df of them hold this one.  Equal scores go by doc_id, null first.

    Items are looked up in blocks of about ``block_items``, each in two passes over the documents.  A sketch has ``places``
    places, of which only those that some item looks up are kept; fewer make the bounds looser, not the result.  Rows with the same
    item_id are one item, equal texts among them counting once.  A null or empty text has no terms, a repeated
    document is ranked as often as it occurs, and without documents or items the result is empty.
    """
    texts = documents.select("doc_id", utf8().alias("text"))
    asked = items.select("item_id", utf8().alias("text")).distinct()
    blocks = math.ceil(asked.count() / block_items) or 1
    result = None
    for block in range(blocks):
        held: dict[int | None, Counter] = {}
        for item_id, text in asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).collect():
            held.setdefault(item_id, Counter()).update(terms(bytes(text)))
        found = _search_block(texts, sorted(held.items(), key=lambda item: (item[0] is not None, item[0])), k, places)
        result = found if result is None else result.union(found)
    return result
