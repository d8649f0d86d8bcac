"""Token counts without tokenizing: byte-level BPE compiled to finite-state transducers.

Two transducers run one after the other. The first reads characters and marks
where the tokenizer's split pattern starts a new piece. Its few states let every
chunk of text be read from all of them at once; the chunks' state maps then
compose in a parallel prefix scan, which tells the state each chunk really
starts in. The second reads the bytes of a piece; each of its transitions emits
by how much the number of tokens changes. Both are compiled as needed from what
the tokenizer library itself does, so the counts equal the library's.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from tokenizers import Tokenizer

from strata.llm.bpe import byte_of_character
from strata.llm.text import add_columns

BLOCK = 1 << 20        # characters whose chunks are read together
MOST_STATES = 200_000  # compiled states kept by one Python process
MOST_PIECES = 1_000_000
LONGEST_KEPT = 64      # characters of a piece whose count is remembered

# What the split pattern tells apart: letters that can follow an apostrophe, other
# letters (L), numbers (N), other visible characters (O), the apostrophe, the space,
# other white space (W) and the end of a text (E).
SYMBOLS = ("s", "t", "m", "d", "r", "e", "v", "l", "L", "N", "O", "'", " ", "W", "E")
LETTERS = SYMBOLS[:9]
# The piece being read: none, a closed contraction, letters, numbers, others, an apostrophe that
# may start a contraction (alone, or with r, v or l), or white space (one character or more, by the last one).
STATES = ("start", "closed", "L", "N", "O", "'", "'r", "'v", "'l", "one space", "one white", "spaces", "whites")
HERE, BEFORE = 1, 2    # marks: a piece starts at this character, at the one before it


def _split_step(state: str, symbol: str) -> tuple[str, int]:
    """Next state of the splitting transducer and the piece starts it marks."""
    kind = "L" if symbol in LETTERS else "O" if symbol == "'" else symbol
    if state in ("'r", "'v", "'l"):
        if symbol == {"'r": "e", "'v": "e", "'l": "l"}[state]:
            return "closed", 0
        after, marks = _split_step("L", symbol)  # no contraction: the letter started a word
        return after, marks | BEFORE
    if state == "'":
        if symbol in ("s", "t", "m", "d"):
            return "closed", 0
        if symbol in ("r", "v", "l"):
            return "'" + symbol, 0
        state = "O"
    if state == kind:
        return state, 0
    white = symbol in (" ", "W")
    if state in ("one space", "one white", "spaces", "whites"):
        if white:
            return ("spaces" if symbol == " " else "whites"), 0
        if symbol != "E":
            if state == "one space":
                return kind, 0
            if state == "spaces":  # the last space belongs to what follows
                return kind, BEFORE
            if state == "whites":  # the last one stands alone
                return _split_step("start", symbol)[0], HERE | BEFORE
    if symbol == "E":
        return "start", HERE
    if white:
        return ("one space" if symbol == " " else "one white"), HERE
    return ("'" if symbol == "'" else kind), HERE


_STEPS = [[_split_step(s, c) for s in STATES] for c in SYMBOLS]
_NEXT = np.array([[STATES.index(after) for after, _ in row] for row in _STEPS], np.uint8)
_MARKS = np.array([[marks for _, marks in row] for row in _STEPS], np.uint8)


def compose(maps: np.ndarray) -> np.ndarray:
    """Row i: where rows 0 to i of state maps lead, one after the other, from every state."""
    reach = 1
    while reach < len(maps):
        maps = np.concatenate([maps[:reach], np.take_along_axis(maps[reach:], maps[:-reach], axis=1)])
        reach *= 2
    return maps


def piece_marks(symbols: np.ndarray, state: int) -> tuple[np.ndarray, int]:
    """Marks of the splitting transducer for every symbol, and the state it ends in."""
    width = max(16, math.isqrt(len(symbols) // 4))
    chunks = np.full(-(-len(symbols) // width) * width, SYMBOLS.index("E"), np.uint8)
    chunks[:len(symbols)] = symbols
    columns = np.ascontiguousarray(chunks.reshape(-1, width).T)
    maps = np.tile(np.arange(len(STATES), dtype=np.uint8), (columns.shape[1], 1))
    for k, column in enumerate(columns):
        maps = _NEXT[column[:, None], maps]
        if k % 8 == 7 and (maps == maps[:, :1]).all():  # every chunk forgot where it started: follow one state
            maps = maps[:, :1]
    maps = np.broadcast_to(maps, (len(maps), len(STATES)))
    at = np.concatenate([[state], compose(maps)[:-1, state]]).astype(np.uint8)
    states = np.empty_like(columns)
    for k, column in enumerate(columns):
        states[k] = at
        at = _NEXT[column, at]
    states = states.T.ravel()[:len(symbols)]
    return _MARKS[symbols, states], int(_NEXT[symbols[-1], states[-1]])


class _State(dict):
    """Transitions compiled so far: byte to (state, change in the number of tokens)."""

    __slots__ = ("ends",)


class PieceTransducer:
    """Counts the tokens of one piece, byte by byte.

    The tokens of a piece's beginning are those of a shorter beginning and one
    more token, the only one that the library leaves whole beside the token
    before it. A state is therefore the set of shorter beginnings that a token
    may still start from: the bytes since, the token before, and how many
    tokens fewer they have.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._model = tokenizer.model
        self._tokens = set(tokenizer.get_vocab(with_added_tokens=False))
        self._beginnings = {t[:k] for t in self._tokens for k in range(1, len(t))}
        self._states: dict[tuple, _State] = {}
        self._start = self._state((("", "", 0),))

    def _state(self, ends: tuple) -> _State:
        if len(self._states) >= MOST_STATES:
            self._states.clear()
            self._start.clear()
        if ends not in self._states:
            self._states[ends] = state = _State()
            state.ends = ends
        return self._states[ends]

    def _stay_apart(self, before: str, token: str) -> bool:
        return [t.value for t in self._model.tokenize(before + token)] == ([before] if before else []) + [token]

    def _compile(self, state: _State, byte: str) -> tuple[_State, int]:
        grown = [(part + byte, before, n) for part, before, n in state.ends]
        last, change = next((part, n + 1) for part, before, n in grown
                            if part in self._tokens and self._stay_apart(before, part))
        ends = [(part, before, n - change) for part, before, n in grown if part in self._beginnings]
        state[byte] = step = self._state((*ends, ("", last, 0))), change
        return step

    def count(self, shown: str) -> int:
        """Tokens of a piece whose bytes are written as the vocabulary writes them."""
        state, tokens = self._start, 0
        for byte in shown:
            state, change = state.get(byte) or self._compile(state, byte)
            tokens += change
        return tokens


class TokenCounter(dict):
    """Counts tokens of texts; as a dictionary, tokens by piece."""

    def __init__(self, content: str):
        """``content`` of a ``tokenizers`` JSON file with byte-level BPE and its usual split pattern."""
        super().__init__()
        layout = json.loads(content)
        split, added = layout["pre_tokenizer"] or {}, layout["added_tokens"]
        if layout["normalizer"] or split.get("type") != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"]:
            raise ValueError("only plain byte-level BPE can be counted")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens must match as they are written")
        tokenizer = Tokenizer.from_str(content)
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        self._pieces = PieceTransducer(tokenizer)
        longest_first = sorted((t["content"] for t in added), key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, longest_first)) or r"(?!)")
        self._shown = {byte: char for char, byte in byte_of_character().items()}
        self._symbols = np.full(0x110000, 255, np.uint8)  # by code point, 255: not met yet

    def _symbol(self, char: str) -> int:
        if char in SYMBOLS[:8] or char in "' ":
            return SYMBOLS.index(char)
        for symbol, like in (("L", "a"), ("N", "1"), ("O", "!")):
            if len(self._split(like + char)) == 1:
                return SYMBOLS.index(symbol)
        return SYMBOLS.index("W")

    def _read(self, text: str) -> np.ndarray:
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        symbols = self._symbols[points]
        if (new := symbols == 255).any():
            for point in np.unique(points[new]).tolist():
                self._symbols[point] = self._symbol(chr(point))
            symbols = self._symbols[points]
        return symbols

    def __missing__(self, piece: str) -> int:
        tokens = self._pieces.count(piece.encode().decode("latin-1").translate(self._shown))
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = tokens
        return tokens

    def count(self, texts: list[str]) -> list[int]:
        parts = [self._added.split(t) for t in texts]
        flat = [p for text in parts for p in text]
        ends = np.cumsum([len(p) + 1 for p in flat]) - 1  # one character after each part stands for its end
        joined = "\n".join(flat) + "\n"
        starts, state = [], 0
        for at in range(0, len(joined), BLOCK):
            symbols = self._read(joined[at:at + BLOCK])
            symbols[ends[np.searchsorted(ends, at):np.searchsorted(ends, at + BLOCK)] - at] = SYMBOLS.index("E")
            marks, state = piece_marks(symbols, state)
            begins = np.append((marks[:1] & BEFORE) > 0, (marks & HERE) > 0)  # from the character before the block
            begins[1:-1] |= (marks[1:] & BEFORE) > 0
            starts.append(np.flatnonzero(begins) + at - 1)
        cuts = np.concatenate(starts)
        edges = cuts.tolist()
        tokens = np.array([self[joined[a:b]] for a, b in zip(edges, edges[1:])] + [0], np.int64)
        places = np.searchsorted(cuts, ends)
        tokens[places] = 0
        by_part = np.diff(np.cumsum(tokens)[places], prepend=0)
        last = np.cumsum([len(text) for text in parts])
        return (np.diff(np.cumsum(by_part)[last - 1], prepend=0) + [len(text) - 1 for text in parts]).tolist()


@lru_cache(maxsize=1)
def _counter(content: str) -> TokenCounter:
    """One counter per Python process: later tasks find its states compiled."""
    return TokenCounter(content)


def count_tokens(docs: DataFrame, vocabulary: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_tokens``, as the ``tokenizers`` library counts them without special tokens added.

    Special tokens written in a text count as one token, the library's default.
    NULL and empty texts have none. ``vocabulary`` is a file on the machine that
    plans the job; tasks receive its content. A column named ``n_tokens`` is replaced.
    """
    with open(vocabulary, encoding="utf-8") as file:
        content = file.read()

    def start():
        return lambda texts: [_counter(content).count([t or "" for t in texts])]

    return add_columns(docs, text, T.StructType([T.StructField("n_tokens", T.LongType())]), start)
