"""Exact duplicates through a cuckoo-filter index of live text digests.

Texts are equal when identical after lower-casing A-Z. Their SHA-256 digests are
spread over buckets; each bucket is one cuckoo filter with the digests it holds.
The filter answers most lookups of new digests alone; a hit is verified against
the stored digests of its slot, so a false positive never merges two texts. A
filter that overflows is rebuilt at twice the size from the stored digests.

Copies are counted per digest and document before the shuffle and per digest and
salt after it, so a text that makes up a third of all rows reaches its bucket as
a few rows.
"""

from __future__ import annotations

import random
from array import array
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.text import ascii_lower, text_of
from strata.session import checkpoint_dir, ship_package, shuffle_partitions

BUCKETS = 65536
SALTS = 16
_SLOTS, _KICKS = 4, 200


class CuckooIndex:
    """Digests with a value each; supports insertion, lookup and deletion."""

    def __init__(self, rows: int = 16):
        """``rows`` (a power of two) of four slots each to start with."""
        self._clear(rows)

    def _clear(self, rows: int) -> None:
        self.rows, self.slots, self.stored = rows, array("H", bytes(2 * _SLOTS * rows)), {}

    def _places(self, digest: bytes) -> tuple[int, int, int]:
        mark = int.from_bytes(digest[8:10], "big") or 1
        row = int.from_bytes(digest[10:18], "big") & (self.rows - 1)
        return mark, row, self._other(row, mark)

    def _other(self, row: int, mark: int) -> int:
        return row ^ (mark * 0x5BD1E995 & (self.rows - 1))

    def _slot(self, row: int, mark: int) -> int:
        """Position of ``mark`` in a row of slots, or -1."""
        for at in range(row * _SLOTS, (row + 1) * _SLOTS):
            if self.slots[at] == mark:
                return at
        return -1

    def get(self, digest: bytes):
        mark, a, b = self._places(digest)
        if self._slot(a, mark) < 0 and self._slot(b, mark) < 0:
            return None
        return self.stored.get((min(a, b), mark), {}).get(digest)

    def put(self, digest: bytes, value) -> None:
        """Insert ``digest``, or replace its value."""
        mark, a, b = self._places(digest)
        known = self.stored.setdefault((min(a, b), mark), {})
        new = digest not in known
        known[digest] = value
        if new and not self._place(mark, a, b):
            entries = list(self.items())
            self._clear(2 * self.rows)
            for d, v in entries:
                self.put(d, v)

    def _place(self, mark: int, a: int, b: int) -> bool:
        for row in (a, b):
            if (at := self._slot(row, 0)) >= 0:
                self.slots[at] = mark
                return True
        for _ in range(_KICKS):
            at = b * _SLOTS + random.randrange(_SLOTS)
            mark, self.slots[at] = self.slots[at], mark
            b = self._other(b, mark)
            if (at := self._slot(b, 0)) >= 0:
                self.slots[at] = mark
                return True
        return False

    def delete(self, digest: bytes) -> bool:
        """Remove ``digest``; False when it is not live."""
        if self.get(digest) is None:
            return False
        mark, a, b = self._places(digest)
        del self.stored[min(a, b), mark][digest]
        at = self._slot(a, mark)
        self.slots[at if at >= 0 else self._slot(b, mark)] = 0
        return True

    def items(self) -> Iterator[tuple[bytes, object]]:
        for known in self.stored.values():
            yield from known.items()


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.binary(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)],
                                      names=["digest", "keep_id", "group_size"])


def text_digests(docs: DataFrame) -> DataFrame:
    """``digest``, ``doc_id`` and the number of ``copies`` of that row (NULL text: empty)."""
    return (docs.select(F.unhex(F.sha2(ascii_lower(text_of()), 256)).alias("digest"), "doc_id")
            .groupBy("digest", "doc_id").agg(F.count(F.lit(1)).alias("copies")))


def update_index(digests: DataFrame, index: DataFrame | None = None, withdrawn: DataFrame | None = None) -> DataFrame:
    """The live digests with their ``keep_id`` (largest doc_id) and ``group_size``.

    ``index`` is an earlier result to build on. Digests of ``withdrawn`` are
    deleted from it before the new ones go in, so a withdrawn text is new again
    when it returns.
    """
    ship_package(digests.sparkSession)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    events = digests.groupBy("digest", salt.alias("salt")).agg(
        F.max("doc_id").alias("keep_id"), F.sum("copies").alias("group_size")).select(
        F.lit(2).alias("step"), "digest", "keep_id", "group_size")
    if index is not None:
        events = events.unionByName(index.select(F.lit(0).alias("step"), "digest", "keep_id", "group_size"))
    if withdrawn is not None:
        events = events.unionByName(withdrawn.select("digest").distinct().select(
            F.lit(1).alias("step"), "digest", F.lit(None).cast("long").alias("keep_id"),
            F.lit(0).cast("long").alias("group_size")))
    bucket = F.pmod(F.xxhash64("digest"), F.lit(BUCKETS))
    laid_out = (events.withColumn("bucket", bucket)
                .repartition(shuffle_partitions(digests.sparkSession), "bucket").sortWithinPartitions("bucket", "step"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, live = None, CuckooIndex(), []
        for batch in batches:
            for step, digest, keep, size, bucket in zip(*(c.to_pylist() for c in batch.columns)):
                if bucket != current:
                    live += [(d, *v) for d, v in held.items()]
                    current, held = bucket, CuckooIndex()
                if step == 1:
                    held.delete(digest)
                    continue
                if known := held.get(digest):
                    keep = max((x for x in (keep, known[0]) if x is not None), default=None)
                    size += known[1]
                held.put(digest, (keep, size))
            yield _batch(live)
            live = []
        yield _batch([(d, *v) for d, v in held.items()])

    return laid_out.mapInArrow(run, "digest binary, keep_id bigint, group_size bigint")


def mark_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Of equal texts the row with the largest doc_id is kept; when that very row
    is repeated, one of its repeats. NULL ids are smaller than any other.
    """
    checkpoint_dir(docs.sparkSession)
    digests = text_digests(docs).checkpoint()
    index = update_index(digests).withColumnRenamed("digest", "_digest")
    each = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return (digests.join(index, F.col("digest") == F.col("_digest"))
            .select("doc_id", "keep_id", "group_size", "digest", each)
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).drop("copy"))
