"""Connected components of a graph given as a table of links.

Alternating star contraction: in turn, every node hands its larger neighbours
and its smaller ones to the smallest node it knows, until each component is a
star around its smallest node. The number of rounds grows with the logarithm of
the component size. A node's smallest neighbour is a partial aggregate and the
join back to its links can be split by adaptive execution, so a hub linked to
much of the graph does not end up in one task. Each round is a reliable
checkpoint, which keeps the plan short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_dir


def _large_star(links: DataFrame) -> DataFrame:
    """Every node's larger neighbours are linked to the smallest node it knows."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("least"))
    return (both.where("b > a").join(least, F.col("a") == F.col("node"))
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours are linked to the smallest of them."""
    least = links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
    moved = links.join(least, F.col("a") == F.col("node")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    own = least.select(F.col("node").alias("a"), F.col("least").alias("b"))
    return moved.where("a <> b").unionByName(own).distinct()


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node with a link to another.

    Links may repeat, point either way or to the node itself; rows with a NULL
    end are no links. Nodes without a link are not listed.
    """
    checkpoint_dir(links.sparkSession)
    x, y = F.col(a), F.col(b)
    now = links.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct().checkpoint()
    before = None
    while True:
        mark = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        now = _small_star(_large_star(now)).checkpoint()
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
