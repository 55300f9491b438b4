"""Packing tokenized documents into training sequences of a fixed length, by sums of squares.

Each document is placed where the sum, over all residual gaps, of the squared number of open sequences
with that gap becomes smallest.  This keeps the open sequences spread over many gaps, so that whatever
length comes next finds one that it fills.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.tables import checkpointed, rows, utf8
from adlens.llm.tokens import default_vocabulary, encoding, read_vocabulary

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])


def _cut(vocabulary: bytes, capacity: int, end_id: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = partial(encoding(vocabulary).encode, allowed_special="all")
        for batch in batches:
            out = []
            for doc_id, text in rows(batch, "doc_id", "text"):
                ids = np.array([*encode(text.decode("utf-8", "replace")), end_id], "<u4")
                first = (len(ids) - 1) % capacity + 1
                starts = [0, *range(first, len(ids), capacity)]
                out += [(doc_id, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True))]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), _PIECES, strict=True)] if out else [pa.array([], f.type) for f in _PIECES], schema=_PIECES)
    return run


def pieces(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0) -> DataFrame:
    """Token counts of every document, each ended by ``end_id``, in pieces of at most ``capacity``.

    Only longer documents are cut, and only their first piece may be shorter than ``capacity``.
    A special token that a text spells out is one token.
    Returns ``doc_id, piece, start, length, ids_crc32``, the last over little-endian 32-bit ids.
    """
    model = read_vocabulary(vocabulary or default_vocabulary())
    return documents.select("doc_id", utf8().alias("text")).mapInArrow(
        _cut(model, capacity, end_id), "doc_id long, piece int, start long, length long, ids_crc32 long")


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence and the offset of each length, given in the order of placement.

    ``open_at[f]`` holds the sequences filled up to f.  Moving one from f to f + n changes the sum of
    squares by ``2 * (count[f + n] - count[f] + 1)``; empty and full sequences do not count.
    """
    count = np.zeros(capacity + 1, np.int64)
    open_at: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    for i, n in enumerate(lengths.tolist()):
        change = count[n:] - count[:capacity + 1 - n] + 1
        change[0] = count[n] + 1
        change[-1] = -count[capacity - n] if n < capacity else 0
        change[1:][count[1:capacity + 1 - n] == 0] = np.iinfo(np.int64).max
        at = len(change) - 1 - int(change[::-1].argmin())
        if at:
            to = open_at[at].pop()
            count[at] -= 1
        else:
            to, made = made, made + 1
        if at + n < capacity:
            open_at[at + n].append(to)
            count[at + n] += 1
        sequence[i], offset[i] = to, at
    return sequence, offset


def _pack_group(capacity: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "piece", "ids_crc32"], ascending=[False, True, True, True], ignore_index=True)
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return group.drop(columns="part").assign(sequence_id=(group["part"].to_numpy() << 32) + sequence, offset=offset)
    return run


def pack(documents: DataFrame, vocabulary: str | None = None, capacity: int = 2048, end_id: int = 0, group_pieces: int = 20_000) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens; see ``pieces`` for how they are cut.

    Pieces are dealt by hash into groups of about ``group_pieces``, which are packed side by side from
    the longest piece to the shortest; each group leaves a handful of sequences partly filled.  Returns
    the columns of ``pieces`` with ``sequence_id`` and ``offset``, the piece's place in its sequence.
    A null or empty text is a piece of one token.  Repeated rows are packed as often as they occur,
    ties in length go by doc_id, and an empty table gives an empty result.
    """
    cut = checkpointed(pieces(documents, vocabulary, capacity, end_id))
    groups = max(1, math.ceil(cut.count() / group_pieces))
    return (cut.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
            .groupBy("part").applyInPandas(
                _pack_group(capacity),
                "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"))
