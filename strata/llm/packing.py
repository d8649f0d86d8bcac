"""Packs tokenized documents into fixed-length training sequences with little padding.

Each task places documents as they come into a fixed number of open windows:
into the one they fill best, or, when none has room, a new one after the fullest
is closed. Documents longer than a window first fill whole windows. What is
still open when a task ends is merged: leftovers of many tasks are strung
together and cut at window length, so only the last window of each merge is
padded. Memory is bounded by the number of open windows.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.bpe import TreeBpe, read_vocabulary
from strata.session import ship_package

CAPACITY = 2048
WINDOWS = 64
MERGED_TASKS = 32     # tasks whose leftovers one task merges
END = 1               # id that closes a document
_MERGED = 1 << 62     # merged sequences are numbered from here
_PER_TASK = 32        # bits for the sequences of one task

Piece = tuple         # doc_id, start, ids, doc_tokens
SCHEMA = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, open boolean")


def place(docs: Iterable[tuple[object, np.ndarray]], capacity: int = CAPACITY,
          windows: int = WINDOWS) -> Iterator[tuple[list[Piece], bool]]:
    """Sequences of pieces, each with whether it was still open at the end."""
    rooms: list[tuple[int, int]] = []      # (free tokens, window), ascending
    held: dict[int, list[Piece]] = {}
    made = 0
    for doc_id, ids in docs:
        total, start = len(ids), 0
        while total - start >= capacity:
            yield [(doc_id, start, ids[start:start + capacity], total)], False
            start += capacity
        need = total - start
        if not need:
            continue
        at = bisect_left(rooms, (need, -1))
        if at < len(rooms):
            room, window = rooms.pop(at)
        else:
            if len(rooms) == windows:
                yield held.pop(rooms.pop(0)[1]), False
            room, window, made = capacity, made, made + 1
            held[window] = []
        held[window].append((doc_id, start, ids[start:], total))
        if room == need:
            yield held.pop(window), False
        else:
            insort(rooms, (room - need, window))
    for window in held.values():
        yield window, True


def string_together(pieces: Iterable[Piece], capacity: int = CAPACITY) -> Iterator[tuple[list[Piece], bool]]:
    """The pieces one after another, cut wherever a window is full."""
    window, room = [], capacity
    for doc_id, start, ids, total in pieces:
        while len(ids):
            part, ids = ids[:room], ids[room:]
            window.append((doc_id, start, part, total))
            start, room = start + len(part), room - len(part)
            if not room:
                yield window, False
                window, room = [], capacity
    if window:
        yield window, False


def _rows(sequences: Iterable[tuple[list[Piece], bool]], first: int) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.bool_())
    names = [x.split()[0] for x in SCHEMA.split(", ")]
    rows: list[tuple] = []

    def batch():
        return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names=names)

    for number, (pieces, is_open) in enumerate(sequences, first + (TaskContext.get().partitionId() << _PER_TASK)):
        offset = 0
        for doc_id, start, ids, total in pieces:
            rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset, is_open))
            offset += len(ids)
        if len(rows) >= 1000:
            yield batch()
            rows.clear()
    yield batch()


def pack(docs: DataFrame, vocabulary: str, path: str, capacity: int = CAPACITY, windows: int = WINDOWS) -> DataFrame:
    """One row per piece of a document: its ids, and where they lie in which sequence.

    Writes the packed windows as Parquet under ``path`` and returns them with the
    leftovers merged. Every document ends with id 1 and every id is in exactly
    one piece; NULL and empty texts are that id alone. Special tokens written in
    a text count as such. Rows with equal or NULL doc_ids are packed separately.
    """
    spark = docs.sparkSession
    ship_package(spark)
    ranks, special = read_vocabulary(vocabulary)

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = TreeBpe(ranks, special)
        encoded = ((doc_id.as_py(), np.append(bpe.encode(text.as_py() or ""), np.uint32(END)))
                   for b in batches for doc_id, text in zip(*b.columns))
        yield from _rows(place(encoded, capacity, windows), 0)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = ((r["doc_id"], r["start"], np.frombuffer(r["ids"], "<u4"), r["doc_tokens"])
                  for b in batches for r in b.to_pylist())
        yield from _rows(string_together(pieces, capacity), _MERGED)

    docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(fill, SCHEMA).write.option(
        "compression", "zstd").parquet(path)
    packed = spark.read.schema(SCHEMA).parquet(path)
    task = F.shiftright("sequence_id", _PER_TASK)
    left = packed.where("open")
    tasks = left.agg(F.coalesce(F.max(task), F.lit(0))).first()[0] + 1
    merged = (left.repartition(-(-tasks // MERGED_TASKS), F.floor(task / MERGED_TASKS))
              .sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, SCHEMA))
    return packed.where("not open").unionByName(merged).drop("open")
