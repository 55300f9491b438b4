"""Byte-level BPE encoding and decoding of whole texts, long ones in overlapping chunks side by side.

A tokenizer first splits a text into pre-tokens, and each is encoded by itself.  Where the next pre-token ends depends
only on the text after the place where it begins.  So once the splits of two overlapping chunks share a boundary, they
agree from there on.  Every chunk is split by itself, starting wherever it happens to begin; neighbours are stitched
at the first boundary that both have, and the pieces between these places are encoded.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adlens.llm.tables import checkpointed, rows, utf8
from adlens.llm.tokens import PATTERN, default_vocabulary, encoding, read_vocabulary

#: The pre-token pattern with the blanks that Unicode names, as the tokenizer understands them.
_PRE_TOKEN = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}").replace(r"\S", r"\P{White_Space}"))

Batches = Iterator[pa.RecordBatch]


def boundaries(text: str) -> list[int]:
    """Ends of the pre-tokens of a text that goes on, where what stands before can be encoded by itself.

    The last pre-token might go on and does not count.  After a blank there is no such place, because the pre-token of a
    run of blanks depends on what follows.
    """
    ends = [m.end() for m in _PRE_TOKEN.finditer(text)][:-1]
    return [end for end in ends if not text[end - 1].isspace()]


def _id_lists(ids: Iterator[list[int]]) -> pa.ListArray:
    """Token ids of several texts.  Each list is packed as it comes, for lists of Python numbers take ten times the space."""
    packed = [np.array(i, np.int32) for i in ids]
    return pa.ListArray.from_arrays(np.cumsum([0, *map(len, packed)], dtype=np.int32), np.concatenate([np.empty(0, np.int32), *packed]))


def _encoded(vocabulary: bytes) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        encode = encoding(vocabulary).encode_ordinary
        for batch in batches:
            ids = _id_lists(encode(text.as_py().decode("utf-8", "replace")) for text in batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "ids"])
    return run


def _chunks(size: int, overlap: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            for doc_id, whole in rows(batch, "doc_id", "text"):
                text, document = whole.decode("utf-8", "replace"), hashlib.sha256(b"%r " % doc_id + whole).hexdigest()
                for at, start in enumerate(range(0, len(text), size)):
                    yield pa.RecordBatch.from_pylist([{"document": document, "doc_id": doc_id, "at": at, "chunk": text[start:start + size + overlap]}], _CHUNK)
    return run


_CHUNK = pa.schema([("document", pa.string()), ("doc_id", pa.int64()), ("at", pa.int32()), ("chunk", pa.string())])


def _split(size: int, overlap: int) -> Callable[[Batches], Batches]:
    def run(batches: Batches) -> Batches:
        for batch in batches:
            found = [(at * size, boundaries(chunk)) for at, chunk in rows(batch, "at", "chunk")]
            head = [[start + b for b in ends if b < overlap] for start, ends in found]
            tail = [[start + b for b in ends if b >= size] for start, ends in found]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(head, pa.list_(pa.int64())), pa.array(tail, pa.list_(pa.int64()))], [*batch.schema.names, "head", "tail"])
    return run


def _encoded_piece(vocabulary: bytes, size: int, overlap: int) -> Callable[[pa.Table], pa.Table]:
    def run(piece: pa.Table) -> pa.Table:
        piece = piece.sort_by("at")
        first, *others = piece["chunk"].to_pylist()
        begin = piece["at"][0].as_py() * size
        text = "".join([first, *(chunk[overlap:] for chunk in others)])
        end = piece["end"][-1].as_py()
        ids = encoding(vocabulary).encode_ordinary(text[piece["start"][0].as_py() - begin:None if end is None else end - begin])
        return piece.select(["document", "doc_id", "copies", "piece"]).slice(0, 1).append_column("ids", _id_lists(iter([ids])))
    return run


def _encode_long(documents: DataFrame, vocabulary: bytes, size: int, overlap: int) -> DataFrame:
    """Encode texts chunk by chunk.  Equal rows are encoded once and repeated at the end."""
    chunk = "document string, doc_id long, at int, chunk string"
    dealt = (documents.mapInArrow(_chunks(size, overlap), chunk).groupBy("document", "at")
             .agg(F.first("doc_id").alias("doc_id"), F.first("chunk").alias("chunk"), F.count("*").alias("copies")))
    split = checkpointed(dealt.select("document", "doc_id", "copies", "at", "chunk").mapInArrow(
        _split(size, overlap), "document string, doc_id long, copies long, at int, chunk string, head array<long>, tail array<long>"))
    # A piece begins at the first boundary shared with the chunk before.  Where a pre-token is longer than the overlap there
    # is none; nothing tells then whether later boundaries are true ones, and the rest of the text is one piece.
    order = Window.partitionBy("document").orderBy("at")
    met = F.when(F.col("at") == 0, F.lit(0).cast("long")).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    starts = (split.select("document", "at", met.alias("start"))
              .withColumn("piece", F.when(F.max(F.col("start").isNull()).over(order), F.lit(None)).otherwise(F.col("at")))
              .withColumns({"piece": F.last("piece", True).over(order), "end": F.when(F.lead("piece").over(order).isNotNull(), F.lead("start").over(order))}))
    pieces = split.drop("head", "tail").join(starts, ["document", "at"]).groupBy("document", "piece").applyInArrow(
        _encoded_piece(vocabulary, size, overlap), "document string, doc_id long, copies long, piece int, ids array<int>")
    whole = pieces.groupBy("document").agg(F.first("doc_id").alias("doc_id"), F.first("copies").alias("copies"),
                                           F.sort_array(F.collect_list(F.struct("piece", "ids"))).alias("pieces"))
    return whole.select("doc_id", F.flatten("pieces.ids").alias("ids"), F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id", "ids")


def encode(documents: DataFrame, vocabulary: str | None = None, chunk: int = 1 << 15, overlap: int = 1 << 11) -> DataFrame:
    """The token ids of every whole text: ``doc_id, ids``, without special tokens.

    Texts of more than ``chunk`` characters are cut into chunks that reach ``overlap`` characters into the next one and
    are encoded on many executors.  ``vocabulary`` is a rank file or a ``tokenizers`` file.  A null or empty text has no
    ids, and repeated rows repeat in the result.
    """
    model = read_vocabulary(vocabulary or default_vocabulary())
    texts, long = documents.select("doc_id", utf8().alias("text")), F.coalesce(F.length("text"), F.lit(0)) > chunk
    return (texts.where(~long).mapInArrow(_encoded(model), "doc_id long, ids array<int>")
            .union(_encode_long(texts.where(long), model, chunk, overlap)))


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for, to ``doc_id, ids``.  Null ids give null."""
    model = read_vocabulary(vocabulary or default_vocabulary())

    def run(batches: Batches) -> Batches:
        to_bytes = encoding(model).decode_bytes
        for batch in batches:
            texts = pa.array((None if ids.values is None else to_bytes(ids.as_py()) for ids in batch.column("ids")), pa.binary())
            yield batch.append_column("decoded", texts)

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
