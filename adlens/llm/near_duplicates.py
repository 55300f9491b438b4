"""Near-duplicate documents: SimHash fingerprints joined with themselves through a binary trie.

A fingerprint has 64 bits; two documents are linked when at most ``max_bits`` of them differ.  The
distinct fingerprints form a binary trie.  The join walks it in pairs of nodes of equal depth, adds up
the bits in which their prefixes differ and leaves a pair as soon as the sum exceeds ``max_bits``.

The 64 bits are cut into ``max_bits + 1`` blocks.  Two linked fingerprints agree in at least one whole
block, so the trie is built once per block with that block in front, and only pairs below the same
block value are walked.  Each such subtree is one unit of work, dealt out by a shuffle.  Where a subtree
holds more than ``max_subtree`` fingerprints, its free bits are cut in the same way, so its prefixes
grow until every subtree fits one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.llm.components import connected_components
from adlens.llm.tables import checkpointed, utf8

BITS = 64
#: Shingles whose bits are counted at a time.
CHUNK = 1 << 16
#: Node pairs walked at a time.
FRONTIER = 1 << 19
#: Children per node of the trees that record which fingerprints belong together.
FANOUT = 32
#: Free bits below which a subtree is not divided further; it holds at most two to this power fingerprints.
FEW_BITS = 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """The SimHash of a text: bit i is set when over half of the shingle hashes have it set.

    A-Z count as a-z, words end at ASCII white space, and repeated shingles count each time.  A text
    with fewer words than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False)) if n > 1 else iter([b" ".join(words)])
    hashes = map(partial(xxhash.xxh64_intdigest, seed=42), shingles)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, n, CHUNK):
        part = np.fromiter(hashes, "<u8", min(CHUNK, n - start))
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def _fingerprints(shingle_words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([simhash(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "print"])
    return run


def _merge(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a[i]`` and ``b[i]`` for every i; ``root`` maps each item to its smallest one."""
    while len(a):
        a, b = root[a], root[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(further := root[root], root):
            root = further
    return root


def trie_groups(keys: np.ndarray, shared_bits: int, max_bits: int) -> np.ndarray:
    """For sorted distinct keys, the first key's index of each group linked below equal ``shared_bits`` prefixes.

    Nodes are index ranges of ``keys``.  A chunk of node pairs moves down one bit at a time; chunks
    wait on a stack, so memory stays bounded however many pairs lie within ``max_bits``.
    """
    root = np.arange(len(keys))
    top = keys >> np.uint64(BITS - shared_bits)
    starts = np.flatnonzero(np.r_[True, top[1:] != top[:-1]])
    ends = np.r_[starts[1:], len(keys)]
    ones: dict[int, np.ndarray] = {}
    many = ends - starts > 1
    starts, ends = starts[many], ends[many]
    stack = [(shared_bits, np.stack([starts, ends, starts, ends, np.zeros_like(starts)]))]
    while stack:
        depth, pairs = stack.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            stack += [(depth, pairs[:, :half]), (depth, pairs[:, half:])]
            continue
        single = (pairs[1] - pairs[0] == 1) & (pairs[3] - pairs[2] == 1)
        a, b = pairs[0, single], pairs[2, single]
        close = np.bitwise_count(keys[a] ^ keys[b]) <= max_bits
        root = _merge(root, a[close], b[close])
        pairs = pairs[:, ~single]
        if not pairs.shape[1]:
            continue
        if depth not in ones:
            ones[depth] = np.r_[0, np.cumsum(keys >> np.uint64(BITS - 1 - depth) & np.uint64(1), dtype=np.int64)]
        a0, a1, b0, b1, bits = pairs
        a_mid, b_mid = (end - (ones[depth][end] - ones[depth][start]) for start, end in ((a0, a1), (b0, b1)))
        other = a0 != b0
        below = np.concatenate([
            np.stack([a0, a_mid, b0, b_mid, bits]), np.stack([a_mid, a1, b_mid, b1, bits]),
            np.stack([a0, a_mid, b_mid, b1, bits + 1]), np.stack([a_mid, a1, b0, b_mid, bits + 1])[:, other]], axis=1)
        alone = (below[0] == below[2]) & (below[1] - below[0] == 1)
        below = below[:, (below[0] < below[1]) & (below[2] < below[3]) & (below[4] <= max_bits) & ~alone]
        if below.shape[1]:
            stack.append((depth + 1, below))
    return root


def longer_prefixes(shared: int, max_bits: int) -> list[int]:
    """Bit masks that add one block of free bits each to a mask of ``shared`` bits.

    Fingerprints that agree in the shared bits and differ in ``max_bits`` others agree under one of the masks.
    """
    free = [i for i in range(BITS) if not shared >> i & 1]
    cuts = [len(free) * i // (max_bits + 1) for i in range(max_bits + 2)]
    return [shared | sum(1 << i for i in free[a:b]) for a, b in pairwise(cuts)]


def _shared_first(prints: np.ndarray, shared: int) -> np.ndarray:
    """Fingerprints with the bits of a mask moved to the front, both parts in their order."""
    out = np.zeros_like(prints)
    for wanted in (1, 0):
        for bit, run in groupby(reversed(range(BITS)), lambda i: shared >> i & 1):
            if bit == wanted:
                places = list(run)
                out = out << np.uint64(len(places)) | prints >> np.uint64(places[-1]) & np.uint64((1 << len(places)) - 1)
    return out


def _walk(max_bits: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        got = [(b.column("shared").to_numpy(), b.column("print").to_numpy()) for b in batches]
        if not got:
            return
        masks, prints = (np.concatenate(x) for x in zip(*got, strict=True))
        for mask in np.unique(masks):
            shared, own = int(mask) % (1 << BITS), prints[masks == mask]
            keys, at = np.unique(_shared_first(own.view(np.uint64), shared), return_index=True)
            root = trie_groups(keys, shared.bit_count(), max_bits)
            order = np.argsort(root, kind="stable")
            first = np.searchsorted(root[order], root[order])
            rank = np.arange(len(order)) - first
            child, parent = order, order[first + (rank - 1).clip(0) // FANOUT]
            linked = rank > 0
            yield pa.RecordBatch.from_arrays([pa.array(own[at[child[linked]]]), pa.array(own[at[parent[linked]]])], ["a", "b"])
    return run


def _mask(bits: int) -> Column:
    return F.lit(bits - (1 << BITS) if bits >> BITS - 1 else bits).cast("long")


def fingerprint_links(prints: DataFrame, max_bits: int = 2, max_subtree: int = 50_000) -> DataFrame:
    """Links ``a, b`` that connect exactly the distinct fingerprints (``print``) joined by steps of ``max_bits``.

    A subtree is named by the mask of its ``shared`` bits and their value, its ``prefix``.
    """
    masks, crowded, links = [0], prints.select("print", F.lit(0).cast("long").alias("shared")), []
    while True:
        longer = {m: longer_prefixes(m, max_bits) for m in masks}
        choices = F.create_map(*(c for m, more in longer.items() for c in (_mask(m), F.array(*map(_mask, more)))))
        masks = sorted({m for more in longer.values() for m in more})
        below = (crowded.select("print", F.explode(choices[F.col("shared")]).alias("shared"))
                 .withColumn("prefix", F.col("print").bitwiseAND(F.col("shared"))))
        large = checkpointed(below.groupBy("shared", "prefix").count().where(
            (F.col("count") > max_subtree) & (F.bit_count("shared") < BITS - max(FEW_BITS, max_bits))))
        last = large.isEmpty()
        small = below if last else below.join(large, ["shared", "prefix"], "left_anti")
        links.append(small.repartition("shared", "prefix").select("shared", "print").mapInArrow(_walk(max_bits), "a long, b long"))
        if last:
            return reduce(DataFrame.union, links)
        crowded = checkpointed(below.join(large, ["shared", "prefix"], "left_semi").select("print", "shared"))


def near_duplicates(documents: DataFrame, shingle_words: int = 3, max_bits: int = 2, max_subtree: int = 50_000) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id, fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest doc_id of
    the group, for every input row.  Null and empty texts have fingerprint 0 and are grouped like any
    other; rows that repeat stay repeated; a null doc_id stays null and never names a group that has
    another id.  Only ``doc_id`` and ``text`` are read.  An empty table gives an empty result.
    """
    prints = checkpointed(
        documents.select("doc_id", utf8().alias("text")).mapInArrow(_fingerprints(shingle_words), "doc_id long, print long"))
    distinct = checkpointed(prints.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    labels = connected_components(fingerprint_links(distinct.select("print"), max_bits, max_subtree))
    grouped = (distinct.join(labels.withColumnRenamed("node", "print"), "print", "left")
               .select("print", "first_id", F.coalesce("label", "print").alias("label")))
    groups = grouped.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(groups, "label").select("print", "component_id"), "print")
            .select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id"))
