"""Near-duplicate documents by SimHash: fingerprints at most a few bits apart are linked.

Fingerprints are computed next to the text; from there on only distinct 64-bit
fingerprints move. Two fingerprints that differ in at most ``r`` bits agree on
two of ``r + 2`` blocks of bits, so each is sent to one bucket per pair of
blocks. Within a bucket the fingerprints are ordered by population count and
compared exactly in tiles (exclusive-or, bit count); tile pairs whose counts lie
further apart than the radius are skipped. Wide buckets are split into bands of
counts that overlap by the radius, so a large family of near copies is shared
out over tasks. Links that connect nothing new within a bucket are not emitted,
which keeps the links fewer than the fingerprints of a bucket.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.llm.text import add_columns
from strata.operators.components import connected_components
from strata.session import checkpoint_dir, ship_package, shuffle_partitions

SHINGLE = 3
RADIUS = 3
TILE = 256
BAND = 4              # population counts per band
_PIECE = 1 << 16      # shingles hashed at a time, bounding memory for very long texts


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """64-bit SimHash of a text as a signed integer; zero without words.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A bit is
    set when more than half of the shingles' hashes have it.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    size = min(shingle, len(words))
    stops = ends[size - 1:].tolist()
    starts = [0, *(ends[:len(stops) - 1] + 1).tolist()]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(stops), _PIECE):
        hashes = b"".join([xxhash.xxh64_digest(joined[i:j], 42)
                           for i, j in zip(starts[at:at + _PIECE], stops[at:at + _PIECE])])
        ones += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(stops)).view(">i8")[0])


def with_fingerprint(docs: DataFrame, text: str = "text", shingle: int = SHINGLE) -> DataFrame:
    """``docs`` with the column ``fingerprint`` (bigint)."""
    field = T.StructType([T.StructField("fingerprint", T.LongType())])
    return add_columns(docs, text, field, lambda: lambda texts: [[fingerprint(t, shingle) for t in texts]])


def tile_links(buckets: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> list[tuple[int, int]]:
    """Links within ``radius`` bits between fingerprints of equal bucket, thinned to a forest.

    Both arrays are ordered by bucket; a bucket's fingerprints are distinct.
    """
    counts = np.bitwise_count(prints.view(np.uint64)).astype(np.int16)
    order = np.lexsort((counts, buckets))
    buckets, prints, counts = buckets[order], prints[order], counts[order]
    group = np.arange(len(prints))
    links = []
    for i in range(0, len(prints), TILE):
        last = min(i + TILE, len(prints)) - 1
        for j in range(i, len(prints), TILE):
            if j > i and (buckets[j] != buckets[last] or counts[j] - counts[last] > radius):
                break  # the bucket has ended, or all further counts are beyond the radius
            near = np.bitwise_count((prints[i:i + TILE, None] ^ prints[None, j:j + TILE]).view(np.uint64)) <= radius
            a, b = np.nonzero(near & (buckets[i:i + TILE, None] == buckets[None, j:j + TILE]))
            a, b = a + i, b + j
            while (apart := group[a] != group[b]).any():
                a, b = a[apart], b[apart]
                links.append((int(prints[a[0]]), int(prints[b[0]])))
                old, new = group[b[0]], group[a[0]]
                lo, hi = np.searchsorted(buckets, buckets[a[0]]), np.searchsorted(buckets, buckets[a[0]], "right")
                group[lo:hi][group[lo:hi] == old] = new
    return links


def near_links(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    ship_package(prints.sparkSession)
    edges = np.linspace(0, 64, radius + 3).astype(int).tolist()
    blocks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    masks = [int(np.uint64(x | y).view(np.int64)) for x, y in combinations(blocks, 2)]
    value, ones = F.col("fingerprint"), F.bit_count("fingerprint")
    bands = F.sequence(F.floor(ones / BAND), F.floor((ones + radius) / BAND))
    tiled = (prints.select("fingerprint", F.explode(bands).alias("band"))
             .select("fingerprint", "band", F.posexplode(F.array(*[value.bitwiseAND(F.lit(m)) for m in masks])))
             .select(F.xxhash64("pos", "col", "band").alias("bucket"), "fingerprint")
             .repartition(shuffle_partitions(prints.sparkSession), "bucket").sortWithinPartitions("bucket"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.empty(0, np.int64), np.empty(0, np.int64))
        for batch in batches:
            rows = [np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns)]
            done = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0  # the last bucket may go on
            yield _table(tile_links(rows[0][:done], rows[1][:done], radius))
            held = (rows[0][done:], rows[1][done:])
        yield _table(tile_links(*held, radius))

    return tiled.mapInArrow(run, "a bigint, b bigint")


def _table(links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], names=["a", "b"])


def group_of_fingerprints(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``fingerprint`` and ``component_id`` of every distinct fingerprint of ``marked``."""
    prints = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(near_links(prints, radius))
    joined = prints.join(groups, F.col("fingerprint") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "fingerprint")).select("fingerprint", "component", "least")
    smallest = joined.groupBy(F.col("component").alias("root")).agg(F.min("least").alias("component_id"))
    return joined.join(smallest, F.col("component") == F.col("root")).select("fingerprint", "root", "component_id")


def near_groups(marked: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Rows of :func:`with_fingerprint` with ``component_id``, the smallest doc_id of their group.

    The rows are checkpointed, so drop the text first if it is not needed. Texts without words have fingerprint zero and are linked like any other. A
    group whose doc_ids are all NULL has a NULL component_id.
    """
    checkpoint_dir(marked.sparkSession)
    marked = marked.checkpoint()
    ids = group_of_fingerprints(marked, radius).select(F.col("fingerprint").alias("_print"), "component_id")
    return marked.drop("component_id").join(ids, F.col("fingerprint") == F.col("_print")).drop("_print")


def keep_first(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row per group of near duplicates: the smallest doc_id's.

    Of rows that share this doc_id one stays. Groups are settled on fingerprints
    alone; then the group's chosen row is found by its hash, so texts are moved
    only for the rows that stay.
    """
    checkpoint_dir(docs.sparkSession)
    row = F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])
    marked = with_fingerprint(docs.select("doc_id", "text", row.alias("row"))).drop("text").checkpoint()
    groups = group_of_fingerprints(marked, radius).select(F.col("fingerprint").alias("_print"), "root")
    first = F.min(F.struct(F.isnull("doc_id").alias("none"), "doc_id", "row")).alias("first")
    chosen = (marked.join(groups, F.col("fingerprint") == F.col("_print")).groupBy("root").agg(first)
              .select(F.col("first.row").alias("_row"), F.col("first.doc_id").alias("_id")))
    kept = docs.withColumn("_own", row).join(
        chosen, (F.col("_own") == F.col("_row")) & F.col("doc_id").eqNullSafe(F.col("_id")))
    return kept.dropDuplicates(["_own", "_id"]).select(*docs.columns)
