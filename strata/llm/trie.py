"""The tree of shared conversation beginnings, with totals per subtree.

Conversations that start with the same turns share a path from the root. A
prompt cache serves every node once instead of once per conversation; the tree
tells what that saves below any node.

Subtree totals are rolled up by centroid decomposition of the parent edges. A
node's weight, the turns of its conversations from there on, falls with every
step down. An edge's level is the highest binary digit in which the weights at
its ends differ, so of the edges of one level no two follow each other without
a higher one between them: cutting a component at its edges of the highest level
splits it like a centroid does, into parts of half the possible weight. From the lowest level up,
the total of the component below an edge is added to the nodes on the path from
that edge to the top of the component above it.

The same weights split the tree for Spark. Where the weight crosses a multiple of
a unit, the tree is cut into components of at most that many nodes, each rolled
up in one task: whole subtrees, and pieces of single paths. The latter are few, at
most twice the number of units in all weights, and their own tree is rolled
up first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.skew import join_per_key
from strata.llm.text import digest, text_of
from strata.session import checkpoint_dir, ship_package, shuffle_partitions

COMPONENT = 4096       # nodes of a component, unless more than UNITS would be needed
UNITS = 65_536
BLOCK = 4096           # turns of a conversation hashed together
_ROW_BITS = 33         # monotonically_increasing_id keeps the partition above these
_SUMS = ("n_leaves", "saved_tokens")


def number_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``place`` (from 1), ``content`` (a 128-bit digest of role and text) and ``words`` of every turn.

    Turns are ordered by number (NULL first), then role and text; NULL role and
    text are empty. Repeated rows are turns of their own. Rows without a conv_id
    are left out. Rows are sorted over all tasks and numbered from where the
    task before ends, so one conversation may hold most of them.
    """
    spark = conversations.sparkSession
    checkpoint_dir(spark)
    order = ["conv_id", "turn", "role", "text", "_row"]
    rows = conversations.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long"), "turn", text_of("role").alias("role"), text_of().alias("text"),
        F.monotonically_increasing_id().alias("_row"))
    sorted_rows = (rows.repartitionByRange(shuffle_partitions(spark), *order).sortWithinPartitions(*order)
                   .select("conv_id", digest(F.col("role"), F.col("text")).alias("content"),
                           F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
                           F.monotonically_increasing_id().alias("_row")).checkpoint()
                   .withColumn("_task", F.shiftright("_row", _ROW_BITS)))
    before = Window.partitionBy("conv_id").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sorted_rows.groupBy("conv_id", "_task").agg(F.min("_row").alias("_first"), F.count("*").alias("_rows"))
    starts = starts.select("conv_id", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")
                                                + 1).alias("_shift"))
    return sorted_rows.join(starts, ["conv_id", "_task"]).select(
        "conv_id", (F.col("_row") + F.col("_shift")).alias("place"), "content", "words")


def _paths(turns: DataFrame) -> DataFrame:
    """For every turn: the node it leads to, that node's parent, and the turns left from it on."""
    block = Window.partitionBy("conv_id", "_block")
    so_far = block.orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hashes = {f"h{k}": F.xxhash64(F.lit(k), "place", "content") for k in (1, 2)}
    hashed = turns.withColumn("_block", F.floor((F.col("place") - 1) / BLOCK)).withColumns(hashes)
    blocks = hashed.groupBy("conv_id", "_block").agg(*[F.bit_xor(h).alias(h) for h in hashes], F.max("place").alias("last"))
    whole = Window.partitionBy("conv_id")
    earlier = whole.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (blocks.select("conv_id", "_block", F.max("last").over(whole).alias("turns"),
                             *[F.coalesce(F.bit_xor(h).over(earlier), F.lit(0)).alias(f"before_{h}") for h in hashes])
               .where(F.col("turns") > BLOCK))
    rolled = hashed.withColumns({f"s{k}": F.bit_xor(f"h{k}").over(so_far) for k in (1, 2)}
                                | {"last": F.max("place").over(block)}).join(carried, ["conv_id", "_block"], "left")
    reached = [F.col(f"s{k}").bitwiseXOR(F.coalesce(f"before_h{k}", F.lit(0))) for k in (1, 2)]
    return rolled.select(
        "conv_id", F.col("place").alias("depth"), "words", digest(F.col("place"), *reached).alias("node"),
        F.when(F.col("place") > 1, digest(F.col("place") - 1, *[r.bitwiseXOR(F.col(h)) for r, h in zip(reached, hashes)]))
        .alias("parent"),
        (F.coalesce("turns", "last") - F.col("place") + 1).alias("left"))


def roll_up(parents: list[int], weights: list[int], values: list[int]) -> list[int]:
    """Sum of ``values`` over the subtree of every node of a forest.

    ``parents`` are indexes, -1 for a top; ``weights`` fall from parent to child.
    """
    sums, totals = list(values), list(values)
    level = [(w - 1 ^ weights[p] - 1).bit_length() if p >= 0 else 1 << 30 for w, p in zip(weights, parents)]
    for below in sorted((v for v, p in enumerate(parents) if p >= 0), key=level.__getitem__):
        at = parents[below]
        sums[at] += totals[below]
        while level[at] < level[below]:
            at = parents[at]
            sums[at] += totals[below]
        totals[at] += totals[below]
    return sums


def _roll_components(rows: DataFrame) -> DataFrame:
    """``rows`` (component, node, parent, weight, the values, and more) with subtree sums as values.

    A parent outside the component counts as none.
    """
    schema = rows.schema

    def solve(part: pa.Table) -> Iterator[pa.RecordBatch]:
        nodes = {n: k for k, n in enumerate(part["node"].to_pylist())}
        parents = [nodes.get(p, -1) for p in part["parent"].to_pylist()]
        tops = part["component"].to_pylist()
        parents = [p if p >= 0 and tops[p] == top else -1 for p, top in zip(parents, tops)]
        weights = part["weight"].to_pylist()
        for name in _SUMS:
            sums = pa.array(roll_up(parents, weights, part[name].to_pylist()), pa.int64())
            part = part.set_column(part.column_names.index(name), name, sums)
        yield from part.to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            last = pc.index(held["component"], held["component"][-1]).as_py()
            if last:  # the component at the end may go on in the next batch
                yield from solve(held.slice(0, last).combine_chunks())
                held = held.slice(last)
        if held is not None:
            yield from solve(held.combine_chunks())

    return rows.mapInArrow(run, schema)


def _add_below(rows: DataFrame, below: DataFrame) -> DataFrame:
    """``rows`` with the values of ``below`` (one row per node) added to their own."""
    more = below.select("node", *[F.col(c).alias(f"_{c}") for c in _SUMS])
    return rows.join(more, "node", "left").withColumns(
        {c: F.col(c) + F.coalesce(f"_{c}", F.lit(0)) for c in _SUMS}).drop(*[f"_{c}" for c in _SUMS])


def _sums() -> list[Column]:
    return [F.sum(c).alias(c) for c in _SUMS]


def subtree_totals(paths: DataFrame, nodes: DataFrame, component: int = COMPONENT, units: int = UNITS) -> DataFrame:
    """``nodes`` with ``n_leaves`` and ``saved_tokens`` summed over their subtrees.

    ``paths`` has a row per conversation and node with ``weight`` and ``member``,
    the node's smallest conversation; ``nodes`` one per node.
    """
    total = nodes.where(F.col("parent").isNull()).agg(F.sum("weight")).first()[0] or 0
    unit = max(component, -(-total // units))
    path = Window.partitionBy("conv_id", "_unit").orderBy("depth")  # at most `unit` rows each
    placed = paths.withColumn("_unit", F.floor((F.col("weight") - 1) / unit)).withColumns(
        {"component": F.first("node").over(path), "above": F.first("parent").over(path)})
    placed = placed.where(F.col("conv_id") == F.col("member")).select(
        "node", "parent", "weight", "component", "above", "_unit", *_SUMS).checkpoint()
    parts = placed.groupBy("component").agg(
        F.first("above").alias("above"), F.max("weight").alias("weight"), F.max("_unit").alias("_unit"), *_sums())
    # whole subtrees hang below a node of a path piece
    hung = parts.where((F.col("_unit") == 0) & F.col("above").isNotNull()).groupBy(
        F.col("above").alias("node")).agg(*_sums()).checkpoint()
    inner = placed.where(F.col("_unit") > 0)
    own = _add_below(inner, hung).groupBy("component").agg(
        F.first("above").alias("above"), F.max("weight").alias("weight"), *_sums())
    # the pieces' own tree: at most two rows per unit
    of_node = inner.select(F.col("node").alias("above"), F.col("component").alias("parent"))
    pieces = own.join(of_node, "above", "left").select(
        F.lit(b"").alias("component"), F.col("component").alias("node"), "parent", "weight", "above", *_SUMS)
    pieces = _roll_components(pieces.repartition(1)).where(F.col("above").isNotNull())
    joined = hung.unionByName(pieces.select(F.col("above").alias("node"), *_SUMS)).groupBy("node").agg(*_sums())
    rolled = _roll_components(_add_below(placed.select("component", "node", "parent", "weight", *_SUMS), joined)
                              .repartition(shuffle_partitions(paths.sparkSession), "component")
                              .sortWithinPartitions("component"))
    return nodes.drop(*_SUMS).join(rolled.select("node", *_SUMS), "node")


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of each node's conv_ids, ascending and comma-joined.

    Sorted tasks join the ids of a node to long pieces, so that the task that
    reads a node's pieces in order gets few rows and holds one at a time.
    """
    parts = shuffle_partitions(ends.sparkSession)

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list[int]] = {}
            for node, conv_id in zip(*[c.to_pylist() for c in batch.columns]):
                found.setdefault(node, []).append(conv_id)
            yield pa.RecordBatch.from_arrays(
                [pa.array(found, pa.binary()), pa.array([ids[0] for ids in found.values()], pa.int64()),
                 pa.array([",".join(map(str, ids)) for ids in found.values()], pa.string())], names=["node", "first", "ids"])

    def hash_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for at, _, ids in zip(*[c.to_pylist() for c in batch.columns]):
                if at != node:
                    done += [(node, state.hexdigest())] if state else []
                    node, state = at, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": h} for n, h in done], RESULT)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": node, "ends_sha256": state.hexdigest()}], RESULT)

    RESULT = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    joined = (ends.select("node", "conv_id").repartitionByRange(parts, "node", "conv_id")
              .sortWithinPartitions("node", "conv_id").mapInArrow(join_ids, "node binary, first bigint, ids string"))
    return (joined.repartition(parts, "node").sortWithinPartitions("node", "first")
            .mapInArrow(hash_ids, "node binary, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame, component: int = COMPONENT) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one (depth 0) included.

    ``turns`` is laid out as :func:`number_turns` does; ``conversations`` lists
    every conv_id once, also of conversations without turns. Columns: ``conv_id``
    (the smallest that begins so), ``depth`` in turns, ``parent_conv_id``,
    ``n_convs``, ``n_children``, and over the subtree ``n_leaves`` and
    ``saved_tokens`` (words that need not be read again); ``ends_sha256`` tells which
    conversations end there. Without conversations there are no rows.
    """
    checkpoint_dir(turns.sparkSession)
    ship_package(turns.sparkSession)
    root = digest(F.lit(0))
    paths = _paths(turns).checkpoint()
    nodes = paths.groupBy("node").agg(
        F.min("conv_id").alias("member"), F.count("*").alias("n_convs"), F.sum("left").alias("weight"),
        F.first("depth").alias("depth"), F.first("parent").alias("parent"), F.max("left").alias("_most"),
        F.first("words").alias("words"))
    nodes = nodes.select(
        "node", "member", "n_convs", "weight", "depth", "parent",
        (F.col("_most") == 1).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")).checkpoint()
    known = nodes.select("node", "member", "weight", "n_convs", *_SUMS)
    rolled = subtree_totals(join_per_key(paths.drop("words", "left"), known, "node", "n_convs"), nodes, component)
    rolled = rolled.withColumn("parent", F.coalesce("parent", root)).drop("weight").checkpoint()

    everyone = conversations.agg(F.min("conv_id").alias("member"), F.count("conv_id").alias("n_convs"))
    top = rolled.where(F.col("depth") == 1).agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in _SUMS])
    top = everyone.join(top).where(F.col("n_convs") > 0).select(  # one row each
        root.alias("node"), "member", "n_convs", F.lit(0).cast("long").alias("depth"), F.lit(None).cast("binary").alias("parent"),
        F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens")
    every = rolled.unionByName(top)
    children = rolled.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    silent = conversations.join(turns.select("conv_id").distinct(), "conv_id", "left_anti")
    ends = paths.where(F.col("left") == 1).select("node", "conv_id").unionByName(silent.select(root.alias("node"), "conv_id"))
    every = every.join(children, "node", "left").join(end_digests(ends), "node", "left").checkpoint()
    parents = every.where("n_children > 0").select(
        F.col("node").alias("parent"), F.col("member").alias("parent_conv_id"), F.col("n_children").alias("_size"))
    placed = join_per_key(every.where("depth > 0"), parents, "parent", "_size").drop("_size").unionByName(
        every.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long")))
    return placed.select(
        F.col("member").alias("conv_id"), "depth", "parent_conv_id", "n_convs",
        F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"), "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
