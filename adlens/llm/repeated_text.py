"""Removal of long passages that already occurred earlier in the corpus, to the byte.

Every place in a text starts a suffix, and two places repeat each other when their suffixes agree in the
first ``threshold`` bytes.  So suffixes are ordered by radix passes from the most significant digit on,
only as deep as the threshold; those still equal after the last digit are the repeated windows.

Writing out one record per byte of the corpus would multiply its size.  The first digit therefore is the
``GRAM`` bytes of a window with the smallest hash, wherever they lie in it.  Neighbouring windows share
them, so one record stands for a run of windows, and equal windows always have equal digits:

1. Runs are ordered by their first digit, then by all bytes that their windows cover.  A run that equals
   an earlier one is repeated as a whole.  One whose first digit is unique is not repeated at all.
2. The windows of the remaining runs are ordered one by one by their whole content.

Digits are compared by hashes of 96 bits or more, and texts below one first digit by 64 bits of their own.
What a task already holds an earlier copy of is settled there, so a passage that every document repeats
sends on one record per task, not one per copy.  Records travel in packed columns, dealt by hash.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adlens.llm.tables import checkpointed, utf8

#: Bytes of the first digit.
GRAM = 32
#: Windows hashed at a time.
CHUNK = 1 << 19
#: Runs with one first digit and different content that a task may send on to one place.
CROWD = 8

_PLACE_BITS = 22
#: The part of a first digit's hash that is sent on; two bytes less per run, and a chance match only costs a comparison.
_GRAM_MASK = np.uint64((1 << 48) - 1)
_FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_RUN = {"gram": "<u8", "content": "<u8", "key": "<i8", "start": "<i8", "n": "u1", "kind": "u1"}
_WINDOW = {"high": "<u8", "low": "<u4", "key": "<i8", "start": "<i8", "kind": "u1"}
_SPAN = {"key": "<i8", "start": "<i8", "n": "u1", "kind": "u1"}
#: Kinds of runs: still to be compared, repeated as a whole, to be compared window by window, and standing for such runs.
COMPARE, REPEATED, OPEN, CROWDED = range(4)

Columns = dict[str, np.ndarray]


class Hasher:
    """Hashes of any substring of a text, from running sums of a polynomial modulo 2**64."""

    def __init__(self, factor: int, size: int) -> None:
        self.up = np.cumprod(np.r_[np.uint64(1), np.full(size, factor, np.uint64)], dtype=np.uint64)
        self.down = np.cumprod(np.r_[np.uint64(1), np.full(size, pow(factor, -1, 1 << 64), np.uint64)], dtype=np.uint64)

    def sums(self, text: np.ndarray) -> np.ndarray:
        out = np.zeros(len(text) + 1, np.uint64)
        np.cumsum((text.astype(np.uint64) + np.uint64(1)) * self.up[:len(text)], out=out[1:])
        return out

    def between(self, sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of ``text[start:end]``, element by element."""
        h = (sums[end] - sums[start]) * self.down[start]
        h ^= h >> np.uint64(32)
        h *= np.uint64(0xD6E8FEB86659FD93)
        return h ^ h >> np.uint64(32)


def _lowest(keys: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` neighbours."""
    step = 1
    while 2 * step <= width:
        keys, step = np.minimum(keys[:-step], keys[step:]), 2 * step
    return np.minimum(keys[:step - width], keys[width - step:]) if step < width else keys


def runs_of(text: np.ndarray, ends: np.ndarray, hasher: Hasher, threshold: int) -> Columns:
    """The runs of windows in texts that stand one after another in ``text`` and end at ``ends``.

    ``start`` is a place in ``text``; windows that would cross an end are left out.
    """
    if len(text) < threshold:
        return {name: np.empty(0, t) for name, t in _RUN.items()}
    sums = hasher.sums(text)
    place = np.arange(len(text) - GRAM + 1)
    gram = hasher.between(sums, place, place + GRAM)
    mask = np.uint64((1 << _PLACE_BITS) - 1)
    chosen = (_lowest(gram & ~mask | place.astype(np.uint64), threshold - GRAM + 1) & mask).astype(np.int64)
    whole = np.ones(len(chosen) + threshold, bool)
    for end in ends.tolist():
        whole[max(0, end - threshold + 1):end] = False
    window = np.flatnonzero(whole[:len(chosen)])
    if not len(window):
        return {name: np.empty(0, t) for name, t in _RUN.items()}
    at = chosen[window]
    first = np.flatnonzero(np.r_[True, (at[1:] != at[:-1]) | (window[1:] != window[:-1] + 1)])
    start, n = window[first], np.diff(np.r_[first, len(window)])
    content = hasher.between(sums, start, start + n - 1 + threshold) + ((at[first] - start) * 256 + n).astype(np.uint64) * np.uint64(_FACTORS[1])
    return {"gram": gram[at[first]] & _GRAM_MASK, "content": content, "start": start, "n": n.astype(np.uint8)}


def packed(target: np.ndarray, columns: Columns, kinds: dict[str, str]) -> pa.RecordBatch:
    """One row ``part, n, data`` for each value of ``target``, the columns of its records one after another.

    All first bytes of a column stand together, then all second ones, so that what is alike compresses well.
    """
    order = np.argsort(target, kind="stable")
    part, first = np.unique(target[order], return_index=True)
    cuts = [*first.tolist(), len(order)]
    columns = {name: columns[name][order].astype(kind) for name, kind in kinds.items()}
    data = [b"".join(c[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes() for c in columns.values()) for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array(np.diff(cuts), pa.int64()), pa.array(data, pa.binary())], ["part", "n", "data"])


def unpacked(table: pa.Table, kinds: dict[str, str]) -> Columns:
    """All records of some rows of ``packed``."""
    got: dict[str, list[np.ndarray]] = {name: [np.empty(0, kind)] for name, kind in kinds.items()}
    for n, data in zip(table["n"].to_pylist(), table["data"].to_pylist(), strict=True):
        at = 0
        for name, kind in kinds.items():
            size = np.dtype(kind).itemsize
            planes = np.frombuffer(data, np.uint8, n * size, at).reshape(size, n)
            got[name].append(np.ascontiguousarray(planes.T).view(kind).ravel())
            at += n * size
    return {name: np.concatenate(c) for name, c in got.items()}


def _new(*columns: np.ndarray) -> np.ndarray:
    """Where sorted records differ from the one before."""
    return np.r_[True, np.any([c[1:] != c[:-1] for c in columns], axis=0)] if len(columns[0]) else np.empty(0, bool)


def _between(keys: np.ndarray, key: int | None) -> tuple[int, int]:
    """Where a key stands among sorted ones; a null key stands nowhere."""
    return (0, 0) if key is None else (int(np.searchsorted(keys, key)), int(np.searchsorted(keys, key, side="right")))


def _take(columns: Columns, which: np.ndarray) -> Columns:
    return {name: c[which] for name, c in columns.items()}


def compared(runs: Columns) -> tuple[Columns, np.ndarray]:
    """Runs in radix order, those that equal an earlier one marked; and how many different ones share each first digit."""
    runs = _take(runs, np.lexsort((runs["start"], runs["key"], runs["content"], runs["gram"])))
    first = _new(runs["gram"], runs["content"])
    # A row that repeats in the input gives the same place twice, which is not earlier than itself.
    head = np.flatnonzero(first)[np.cumsum(first) - 1] if len(first) else np.empty(0, np.int64)
    same = (runs["key"] == runs["key"][head]) & (runs["start"] == runs["start"][head])
    runs["kind"] = np.where(same, runs["kind"], REPEATED).astype(np.uint8)
    digit = np.cumsum(_new(runs["gram"])) - 1
    return runs, np.bincount(digit, first)[digit] if len(digit) else np.empty(0)


def _first_pass(threshold: int, parts: int, crowd: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = Hasher(_FACTORS[0], 2 * CHUNK + threshold)
        found: list[Columns] = []
        waiting: list[tuple[int, int, bytes]] = []

        def hash_waiting() -> None:
            ends = np.cumsum([len(t) for _, _, t in waiting])
            runs = runs_of(np.frombuffer(b"".join(t for _, _, t in waiting), np.uint8), ends, hasher, threshold)
            text = np.searchsorted(ends, runs["start"], side="right")
            runs["key"] = np.array([k for k, _, _ in waiting], np.int64)[text]
            runs["start"] = runs["start"] + (np.array([s for _, s, _ in waiting]) - np.r_[0, ends[:-1]])[text]
            runs["kind"] = np.full(len(text), COMPARE, np.uint8)
            found.append(runs)
            waiting.clear()

        def sent() -> pa.RecordBatch:
            runs, sharing = compared({name: np.concatenate([f[name] for f in found]) for name in _RUN})
            found.clear()
            crowded = (sharing > crowd) & (runs["kind"] == COMPARE)
            runs["kind"][crowded] = np.where(_new(runs["gram"][crowded]), CROWDED, OPEN)
            settled = (runs["kind"] == REPEATED) | (runs["kind"] == OPEN)
            target = np.where(settled, runs["key"].astype(np.uint64), runs["gram"]) % np.uint64(parts)
            order = np.lexsort((runs["start"], runs["key"]))
            return packed(target[order].astype(np.int64), _take(runs, order), _RUN)

        size = 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                for at in range(0, len(text) - threshold + 1, CHUNK):
                    waiting.append((key, at, text[at:at + CHUNK + threshold - 1]))
                    size += len(waiting[-1][2])
                    if size > CHUNK:
                        hash_waiting()
                        size = 0
            if sum(len(f["n"]) for f in found) > 8 * CHUNK:
                yield sent()
        if waiting:
            hash_waiting()
        if found:
            yield sent()
    return run


def _second_pass(blocks: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        runs = unpacked(table, _RUN)
        settled = (runs["kind"] == REPEATED) | (runs["kind"] == OPEN)
        crowds = runs["gram"][runs["kind"] == CROWDED]
        rest, sharing = compared(_take(runs, ~settled))
        crowded = np.isin(rest["gram"], crowds)
        rest["kind"] = np.where((rest["kind"] != REPEATED) & ((sharing > 1) | crowded), OPEN, rest["kind"]).astype(np.uint8)
        rest = _take(rest, (rest["kind"] == REPEATED) | (rest["kind"] == OPEN))
        spans = {name: np.r_[runs[name][settled], rest[name]] for name in _SPAN}
        spans = _take(spans, np.lexsort((spans["start"], spans["key"])))
        return pa.Table.from_batches([packed(spans["key"] % blocks, spans, _SPAN)])
    return run


def _windows(threshold: int, parts: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        spans = unpacked(table, _SPAN)
        spans = _take(spans, spans["kind"] == OPEN)
        spans = _take(spans, np.lexsort((spans["start"], spans["key"])))
        hashers = [Hasher(f, CHUNK + 2 * threshold) for f in _FACTORS] if len(spans["n"]) else []
        found = {name: [np.empty(0, kind)] for name, kind in _WINDOW.items()}
        texts = texts.select(["key", "text"]).sort_by("key")
        for key, text in zip(texts["key"].to_pylist(), texts["text"], strict=True):
            a, b = _between(spans["key"], key)
            if a == b:
                continue
            n = spans["n"][a:b].astype(np.int64)
            start = np.repeat(spans["start"][a:b] - np.cumsum(n) + n, n) + np.arange(n.sum())
            text = np.frombuffer(text.as_py(), np.uint8)
            for at in range(int(start[0]), int(start[-1]) + 1, CHUNK):
                own = start[np.searchsorted(start, at):np.searchsorted(start, at + CHUNK)]
                high, low = (h.between(h.sums(text[at:at + CHUNK + threshold]), own - at, own - at + threshold) for h in hashers)
                values = high, (low >> np.uint64(32)).astype(np.uint32), np.full(len(own), key), own, np.full(len(own), COMPARE, np.uint8)
                for name, c in zip(_WINDOW, values, strict=True):
                    found[name].append(c)
        windows = {name: np.concatenate(c) for name, c in found.items()}
        # Windows stand in the order of the corpus, so all but the first of equal ones are repeats.
        order = np.argsort(windows["high"], kind="stable")
        again = order[~_new(windows["high"][order], windows["low"][order])]
        windows["kind"][again] = REPEATED
        target = np.where(windows["kind"] == REPEATED, windows["key"].astype(np.uint64), windows["high"]) % np.uint64(parts)
        windows["high"][again], windows["low"][again] = 0, 0
        return pa.Table.from_batches([packed(target.astype(np.int64), windows, _WINDOW)])
    return run


def _last_pass(blocks: int) -> Callable[[pa.Table], pa.Table]:
    def run(table: pa.Table) -> pa.Table:
        windows = unpacked(table, _WINDOW)
        settled = windows["kind"] == REPEATED
        w = _take(windows, ~settled)
        w = _take(w, np.lexsort((w["start"], w["key"], w["low"], w["high"])))
        again = ~_new(w["high"], w["low"])
        w = {name: np.r_[windows[name][settled], w[name][again]] for name in ("key", "start")}
        w = _take(w, np.lexsort((w["start"], w["key"])))
        ones = np.ones(len(w["key"]), np.uint8)
        return pa.Table.from_batches([packed(w["key"] % blocks, {"key": w["key"], "start": w["start"], "n": ones, "kind": ones}, _SPAN)])
    return run


def _removed(threshold: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def run(texts: pa.Table, table: pa.Table) -> pa.Table:
        spans = unpacked(table, _SPAN)
        spans = _take(spans, spans["kind"] == REPEATED)
        spans = _take(spans, np.argsort(spans["key"], kind="stable"))
        kept, counts = [], []
        for key, text in zip(texts["key"].to_pylist(), texts["text"], strict=True):
            text = text.as_py()
            a, b = _between(spans["key"], key)
            if a == b:
                kept.append(text)
                counts.append((len(text), 0, 0))
                continue
            edges = np.zeros(len(text) + 1, np.int64)
            np.add.at(edges, spans["start"][a:b], 1)
            np.add.at(edges, spans["start"][a:b] + spans["n"][a:b] - 1 + threshold, -1)
            gone = np.cumsum(edges[:-1]) > 0
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
            counts.append((len(text), int(gone.sum()), int(np.count_nonzero(gone & ~np.r_[False, gone[:-1]]))))
        numbers = [pa.array([c[i] for c in counts], pa.int64()) for i in range(3)]
        return pa.Table.from_arrays([texts["row"], pa.array(kept, pa.binary()), *numbers], ["row", "kept", "n_bytes", "n_removed", "n_spans"])
    return run


def remove_repeated_text(documents: DataFrame, threshold: int = 100, block_bytes: int = 8 << 20) -> DataFrame:
    """Cut every byte that lies in a string of ``threshold`` bytes which also starts earlier.

    Earlier means in a document with a smaller doc_id, or further left in the same one; overlapping
    strings count, and all are judged on the input.  Returns one row per document: ``row`` (a struct of its
    columns without the text), ``kept`` (the remaining bytes), and the counts ``n_bytes``, ``n_removed`` and
    ``n_spans`` (unbroken runs of removed bytes).

    A null text is empty.  Rows that share a doc_id count as documents in the order of their texts.  A row
    without a doc_id has no place in the order, so it is neither cut nor compared.  A task holds about
    ``block_bytes`` of text, or one document, and what was found in it.
    """
    if not GRAM < threshold < GRAM + 256:
        raise ValueError(f"threshold must lie between {GRAM + 1} and {GRAM + 255}")
    rest = [F.col(f"`{c}`") for c in documents.columns if c != "text"]
    texts = documents.select(F.struct(*rest).alias("row"), F.col("doc_id").cast("long").alias("key"), utf8().alias("text"))
    size = texts.groupBy("key").agg(F.count("key").alias("n"), F.sum(F.octet_length("text")).alias("size")).agg(
        F.max("n"), F.sum("size"), F.min("key"), F.max("key")).first()
    if (size[0] or 0) > 1 and size[0] * (max(-size[2], size[3]) + 1) >= 1 << 63:
        # No room to number the repeats within such ids: rows are numbered in their order instead.
        ranked = texts.where("key IS NOT NULL").repartitionByRange("key", "text").sortWithinPartitions("key", "text")
        texts = checkpointed(ranked.withColumn("key", F.monotonically_increasing_id()).union(texts.where("key IS NULL")))
    elif (size[0] or 0) > 1:
        nth = F.row_number().over(Window.partitionBy("key", F.when(F.col("key").isNull(), F.xxhash64("text"))).orderBy("text"))
        texts = texts.withColumn("key", F.col("key") * size[0] + nth - 1)
    blocks = 2 * math.ceil((size[1] or 0) / block_bytes / 2) + 1
    texts = texts.withColumn("part", F.coalesce(F.pmod("key", F.lit(blocks)), F.pmod(F.xxhash64("text"), F.lit(blocks))).cast("long"))
    record = "part long, n long, data binary"
    spans = checkpointed(
        texts.where("key IS NOT NULL").select("key", "text").mapInArrow(_first_pass(threshold, blocks, CROWD), record)
        .groupBy("part").applyInArrow(_second_pass(blocks), record))
    by_part = texts.groupBy("part")
    repeated = (by_part.cogroup(spans.groupBy("part")).applyInArrow(_windows(threshold, blocks), record)
                .groupBy("part").applyInArrow(_last_pass(blocks), record))
    result = T.StructType([T.StructField("row", texts.schema["row"].dataType), T.StructField("kept", T.BinaryType()),
                           *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans"))])
    return by_part.cogroup(spans.union(repeated).groupBy("part")).applyInArrow(_removed(threshold), result)
