"""Compresses vectors to a few bytes: each part of a vector becomes the number of a codebook entry.

A part's nearest entry is found by slicing and intersecting. Per dimension the
entries' coordinates are sorted, each position with a mask of the entries before
it; the entries inside a range are then the difference of two masks. An initial
radius around the part selects a range per dimension, and the masks of all
dimensions, ANDed, hold the entries inside the box. The distance to one of them
bounds the box that must hold the nearest entry; only its entries are measured.

Components are whole numbers, floor(256 x), so results do not depend on the
order of additions. Codebooks start from the vectors with the smallest keys and
are refined by all vectors: tasks add up the parts of each entry, and one row
per entry and task is shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from strata.session import ship_package

PARTS = 16
ENTRIES = 64           # one bit each in a mask
ROUNDS = 2
LARGEST = 2.0 ** 18    # components beyond this count as not finite: squared distances stay within 64 bits


class Codebook:
    """Finds the nearest of up to 64 entries for many parts at once."""

    def __init__(self, entries: np.ndarray):
        """``entries``: whole numbers, one row each."""
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self._before = np.concatenate([np.zeros_like(bits[:1]), np.bitwise_or.accumulate(bits, axis=0)])
        # half the usual gap between neighbours in one dimension
        self._radius = max(1, int(np.ptp(entries, axis=0).mean()) // 8)

    def _within(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Mask of the entries in the box of ``radius`` around each part."""
        inside = np.full(len(parts), ~np.uint64(0))
        for k in range(parts.shape[1]):
            low = np.searchsorted(self._sorted[:, k], parts[:, k] - radius, "left")
            high = np.searchsorted(self._sorted[:, k], parts[:, k] + radius, "right")
            inside &= self._before[high, k] ^ self._before[low, k]
        return inside

    def _distance(self, parts: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        return ((parts - self.entries[chosen]) ** 2).sum(axis=1)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each part's nearest entry, the lower one of equals, and its squared distance."""
        radius = np.full(len(parts), self._radius)
        inside = self._within(parts, radius)
        while len(none := np.flatnonzero(inside == 0)):
            radius[none] *= 2
            inside[none] = self._within(parts[none], radius[none])
        bound = self._distance(parts, _lowest(inside)[1])
        left = self._within(parts, np.sqrt(bound).astype(np.int64) + 1)
        best, chosen = np.full(len(parts), np.iinfo(np.int64).max), np.zeros(len(parts), np.int64)
        while len(rows := np.flatnonzero(left)):
            bit, entry = _lowest(left[rows])
            distance = self._distance(parts[rows], entry)
            closer = distance < best[rows]
            best[rows[closer]], chosen[rows[closer]] = distance[closer], entry[closer]
            left[rows] ^= bit
        return chosen, best


def _lowest(masks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lowest bit set in each mask, and its index."""
    bits = masks & (~masks + np.uint64(1))
    return bits, np.bitwise_count(bits - np.uint64(1)).astype(np.int64)


@dataclass
class Codebooks:
    """One codebook per part: ``entries[part, entry]`` holds whole numbers."""

    entries: np.ndarray
    length: int           # components of a vector

    def split(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as whole numbers, one row per vector and part; missing components at the end are zero."""
        flat = np.asarray(vectors.flatten(), float).reshape(len(vectors), self.length)
        out = np.zeros((len(flat), self.entries.shape[0] * self.entries.shape[2]), np.int64)
        out[:, :self.length] = np.floor(256 * flat)
        return out.reshape(len(flat), self.entries.shape[0], -1)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Entry and squared distance of every part."""
        found = [Codebook(e).nearest(vectors[:, k]) for k, e in enumerate(self.entries)]
        return np.stack([c for c, _ in found], axis=1), np.stack([d for _, d in found], axis=1)


def usable(vector: Column) -> Column:
    """Whether a vector has components, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce(F.abs(x) <= LARGEST, F.lit(False))), F.lit(False))


def _refine(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """Every entry becomes the mean, rounded down, of the parts nearest to it."""
    parts, entries, width = books.entries.shape
    sums = [f"sum{k}" for k in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((parts * entries, width + 1), np.int64)
        for batch in batches:
            split = books.split(batch.column(0))
            slots = books.encode(split)[0] + np.arange(parts) * entries
            np.add.at(totals, slots.ravel(), np.insert(split.reshape(-1, width), 0, 1, axis=1))
        used = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, totals[used].T)], names=["slot", "n", *sums])

    made = vectors.select("_vector").mapInArrow(add_up, ", ".join(f"{c} bigint" for c in ("slot", "n", *sums)))
    refined = books.entries.copy()
    # one row per entry of a codebook
    for slot, n, *total in made.groupBy("slot").agg(*[F.sum(c) for c in ("n", *sums)]).collect():
        refined[slot // entries, slot % entries] = np.array(total) // n
    return Codebooks(refined, books.length)


def compress(vectors: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES,
             rounds: int = ROUNDS) -> tuple[DataFrame, Codebooks | None]:
    """``vectors`` with ``code`` (one byte per part) and ``error`` instead of the vector, and the codebooks.

    ``error`` is the squared distance between a vector and what its code stands
    for. Left out are rows whose vector is NULL, empty, holds a NULL or
    non-finite component, or differs in length from the vector with the smallest
    key. Repeated keys keep all their rows. Without any usable vector the result
    is empty and there are no codebooks. Columns named ``code`` or ``error`` are replaced.
    """
    ship_package(vectors.sparkSession)
    others = [f for f in vectors.schema.fields if f.name not in (vector, "code", "error")]
    schema = T.StructType([*others, T.StructField("code", T.BinaryType()), T.StructField("error", T.LongType())])
    good = vectors.where(usable(F.col(f"`{vector}`"))).select(
        *[F.col(f"`{f.name}`") for f in others], F.col(f"`{vector}`").alias("_vector"))
    order = [F.col(f"`{key}`").alias("_key"), "_vector"]
    first = [r._vector for r in good.select(*order).orderBy("_key", "_vector").limit(1).collect()]
    if not first:
        return vectors.sparkSession.createDataFrame([], schema), None
    length = len(first[0])
    good = good.where(F.size("_vector") == length)
    start = [r._vector for r in good.select(*order).orderBy("_key", "_vector").limit(entries).collect()]
    books = Codebooks(np.zeros((parts, 1, -(-length // parts)), np.int64), length)
    books.entries = books.split(pa.array(start)).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _refine(good, books)
    types = to_arrow_schema(schema).types

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, errors = books.encode(books.split(batch.column(batch.num_columns - 1)))
            made = [pa.array([c.tobytes() for c in codes.astype(np.uint8)], types[-2]), pa.array(errors.sum(axis=1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *made], names=schema.fieldNames())

    return good.mapInArrow(encode, schema), books
