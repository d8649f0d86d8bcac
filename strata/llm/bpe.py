"""Byte-level BPE encoding and decoding by tree reduction.

A text is halved until the pieces are short, each piece is encoded, and
neighbours are joined up the tree. Joining re-encodes a window around the seam
that grows until it starts and ends where a word follows white space: no token
ever crosses such a place, whatever stands on either side, so all tokens outside
the window are final. A text without such a place (one endless word) is
re-encoded whole. Decoding concatenates up the same tree.

Token ids are binary columns of little-endian unsigned 32-bit integers, the
layout that training loaders map into memory.
"""

from __future__ import annotations

import base64
import json
import re

import numpy as np
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from strata.llm.text import add_columns

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF = 2048           # characters encoded, or ids decoded, in one go
_CUT = re.compile(r"(?<=\S) ")
# White space so long that the split pattern's look-ahead runs out of stack; \s also has U+001C to U+001F, the pattern's doesn't.
_LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{10000,}")


def byte_of_character() -> dict[str, int]:
    """The byte each character of a byte-level vocabulary file stands for.

    Printable bytes are written as themselves and the others as U+0100 onwards.
    """
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


def read_vocabulary(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ranks by token bytes, and special tokens, of a ``.tiktoken`` or ``tokenizers`` JSON file."""
    if not path.endswith(".json"):
        with open(path, "rb") as lines:
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}, {}
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    special = {t["content"]: t["id"] for t in content["added_tokens"]}
    byte_of = byte_of_character()
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in content["model"]["vocab"].items() if token not in special}
    return ranks, special


class TreeBpe:
    """Encoder and decoder of one vocabulary; special tokens in a text are recognised if given."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int] | None = None, leaf: int = LEAF,
                 pattern: str = PATTERN):
        """``pattern`` splits texts into pieces, which may hold white space only at their start."""
        self._bpe = tiktoken.Encoding("corpus", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special or {})
        self._spaces = tiktoken.Encoding("spaces", pat_str=r"\s+", mergeable_ranks=ranks, special_tokens={})
        self._special = tuple(special or ())
        self._leaf = leaf

    def _flat(self, text: str) -> np.ndarray:
        """Ids of a text in one go.

        A long run of white space is one piece, but for its last character if a
        word follows, and is encoded as such.
        """
        parts, at = [], 0
        for run in _LONG_SPACE.finditer(text) if len(text) >= 10_000 else ():
            end = run.end()
            if end < len(text) and not text.startswith(self._special, end):
                end -= 1
            parts += [self._bpe.encode_to_numpy(text[at:run.start()], allowed_special="all"),
                      self._spaces.encode_to_numpy(text[run.start():end])]
            at = end
        rest = self._bpe.encode_to_numpy(text[at:], allowed_special="all")
        return np.concatenate([*parts, rest]) if parts else rest

    def encode(self, text: str) -> np.ndarray:
        if len(text) <= self._leaf:
            return self._flat(text)
        left, right = text[:len(text) // 2], text[len(text) // 2:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, a: np.ndarray, right: str, b: np.ndarray) -> np.ndarray:
        reach, start, end = 16, None, None
        while start is None or end is None:
            reach *= 2
            if start is None:
                base = max(0, len(left) - reach)
                cuts = [m.start() for m in _CUT.finditer(left, base)]
                start = cuts[-1] if cuts else None if base else 0
            if end is None:
                cut = _CUT.search(right, 0, reach)
                end = cut.start() if cut else None if reach < len(right) else len(right)
        tail, head = left[start:], right[:end]
        return np.concatenate([a[:len(a) - len(self._flat(tail))], self._flat(tail + head), b[len(self._flat(head)):]])

    def decode(self, ids: np.ndarray) -> bytes:
        if len(ids) <= self._leaf:
            return self._bpe.decode_bytes(ids.tolist())
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``ids`` (binary) and ``n_tokens``. NULL reads as empty: no ids.

    ``vocabulary`` is a file on the machine that plans the job; tasks receive its content.
    """
    ranks, _ = read_vocabulary(vocabulary)
    fields = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("ids", T.BinaryType())])

    def start():
        bpe = TreeBpe(ranks)

        def encode(texts):
            ids = [bpe.encode(t or "") for t in texts]
            return [[len(x) for x in ids], [x.astype("<u4").tobytes() for x in ids]]
        return encode

    return add_columns(docs, text, fields, start)


def decode_ids(tokens: DataFrame, vocabulary: str, ids: str = "ids") -> DataFrame:
    """``tokens`` with ``decoded``: the bytes its ids stand for. NULL ids decode to nothing."""
    ranks, _ = read_vocabulary(vocabulary)

    def start():
        bpe = TreeBpe(ranks)
        return lambda values: [[bpe.decode(np.frombuffer(v or b"", "<u4")) for v in values]]

    return add_columns(tokens, ids, T.StructType([T.StructField("decoded", T.BinaryType())]), start)
