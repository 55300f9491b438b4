"""Byte-level BPE tokenizers, read from a vocabulary file and carried to the executors by value."""

from __future__ import annotations

import base64
import json
import os
from functools import cache

import tiktoken

#: How byte-level BPE splits a text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Vocabulary used when none is named.
DEFAULT_FILE = "byte_bpe_50k.json"


def default_vocabulary() -> str:
    """The default vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)


def _byte_of() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: printable bytes as themselves, others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = (b for b in range(256) if b not in printable)
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(path: str) -> bytes:
    """The content of a ``tokenizers`` JSON file or a ``tiktoken`` rank file, read where the job starts."""
    with open(path, "rb") as file:
        return file.read()


@cache
def encoding(vocabulary: bytes) -> tiktoken.Encoding:
    """The tokenizer of a byte-level BPE vocabulary.

    Its ``encode_ordinary`` takes strings of special tokens in a text as ordinary text.
    """
    special: dict[str, int] = {}
    if vocabulary[:1] == b"{":
        model = json.loads(vocabulary)
        special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
        of = _byte_of()
        ranks = {bytes(map(of.__getitem__, token)): i for token, i in model["model"]["vocab"].items() if token not in special}
    else:
        ranks = {base64.b64decode(token): int(i) for token, i in map(bytes.split, vocabulary.splitlines())}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
