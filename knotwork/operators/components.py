"""Connected components by alternating large-star and small-star rounds.

The algorithm of Kiveris et al., *Connected Components in MapReduce and Beyond* (SoCC 2014):
edges are kept as ``(v, p)`` pairs with ``p < v``. Large-star points every larger neighbour
of a node at the node's smallest neighbour; small-star points a node and its smaller
neighbours at the smallest of them. The rounds converge in O(log² n) to one star per
component centred at its smallest node id, so long chains (a transit line) need far fewer
rounds than label propagation, whose round count is the diameter.

As components converge, nearly all rows point at a few roots. Their pairs compress so well that adaptive execution may not see
how many a partition holds. So pairs at such hubs stay where they are and meet a short table of hubs; only the others are
shuffled. The stored tables cut the lineage, and a round that changes nothing ends the search.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from knotwork.session import run_dir, small_tasks

BROADCAST_NODES = 200_000  # rows of two ids, some MB: a search has two joins a round
FILE_ROWS = 200_000  # pairs that one task may group and write: less than a second's work
HUB_ROWS = 500_000  # pairs at one node that a task may sort
TASK_NODES = 500_000  # nodes that a task joins to their components


def _stored(df: DataFrame, most: int | None = None) -> tuple[DataFrame, tuple]:
    """``df`` written to the shared folder, with its row count and a checksum that ignores row order.

    Where it is known to have few rows (``most``), they go to one file. A search has many rounds, and a file for each partition
    would take longer to write and to read again than the rows do.
    """
    if most is not None and most <= FILE_ROWS:
        df = df.coalesce(1)
    path, seen = run_dir(df.sparkSession, "components"), Observation(f"edges-{uuid.uuid4().hex}")
    (df.observe(seen, F.count(F.lit(1)).alias("rows"), F.bit_xor(F.xxhash64(*df.columns)).alias("checksum"))
     .write.parquet(path))
    return df.sparkSession.read.schema(df.schema).parquet(path), (seen.get["rows"], seen.get["checksum"])


def _normalized(pairs: DataFrame) -> DataFrame:
    return (pairs.where(F.col("src") != F.col("dst"))
            .select(F.greatest("src", "dst").alias("v"), F.least("src", "dst").alias("p"))
            .distinct())


def _smallest(e: DataFrame, rows: int | None = None) -> tuple[DataFrame, int]:
    """The smallest smaller neighbour ``m`` of every node ``a`` that has one in the ``rows`` pairs of ``e``, and the number of these nodes."""
    low, (nodes, _) = _stored(e.groupBy(F.col("v").alias("a")).agg(F.min("p").alias("m")), rows)
    return low, nodes


def _with_smallest(e: DataFrame, rows: int, end: str, low: DataFrame, nodes: int) -> DataFrame:
    """The ``rows`` pairs of ``e`` with the ``m`` of their ``end``, null where it has none. ``low`` holds ``nodes`` rows."""
    low = low.withColumnRenamed("a", end)
    if nodes <= BROADCAST_NODES:
        return e.join(F.broadcast(low), end, "left").select("v", "p", "m")
    low = low.hint("merge")  # a small file may hold many rows, too many to broadcast in every round
    if rows > HUB_ROWS:
        counts = e.groupBy(end).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > HUB_ROWS)
        hubs, (found, _) = _stored(counts.join(low, end, "left").select(end, "m"))
        if found:
            hubs = F.broadcast(hubs)
            others = e.join(hubs, end, "left_anti").join(low, end, "left")
            return e.join(hubs, end).select("v", "p", "m").unionByName(others.select("v", "p", "m"))
    return e.join(low, end, "left").select("v", "p", "m")


def _large_star(e: DataFrame, rows: int) -> DataFrame:
    # Each edge (v, a) becomes (v, m(a)), with m(a) = a where a has no smaller neighbour.
    return (_with_smallest(e, rows, "p", *_smallest(e, rows))
            .select("v", F.coalesce("m", "p").alias("p"))
            .distinct())


def _small_star(e: DataFrame, rows: int) -> DataFrame:
    # A node v and each of its smaller neighbours point at m(v).
    low, nodes = _smallest(e, rows)
    moved = (_with_smallest(e, rows, "v", low, nodes)
             .select(F.col("p").alias("v"), F.col("m").alias("p"))
             .where(F.col("v") != F.col("p")))
    centre = low.select(F.col("a").alias("v"), F.col("m").alias("p"))
    return moved.unionByName(centre).distinct()


def _pointers(pairs: DataFrame) -> tuple[DataFrame, int]:
    """The rows of :func:`component_pointers` and their number."""
    with small_tasks(pairs.sparkSession):
        e, state = _stored(_normalized(pairs))
        before = None
        while state != before and state[0]:
            before = state
            e, (rows, _) = _stored(_large_star(e, state[0]), state[0])  # neither star adds pairs
            e, state = _stored(_small_star(e, rows), rows)
    return e.select(F.col("v").alias("node_id"), F.col("p").alias("component_id")), state[0]


def component_pointers(pairs: DataFrame) -> DataFrame:
    """``(node_id, component_id)`` for every node that has an edge (component_id < node_id only).

    Nodes that are the smallest of their component do not appear; callers default them to
    themselves.
    """
    return _pointers(pairs)[0]


def connected_components(node_ids: DataFrame, pairs: DataFrame) -> DataFrame:
    """The component of every node: ``node_id, component_id`` (smallest id in the component).

    ``node_ids`` lists every node (isolated ones included); ``pairs`` holds ``(src, dst)``
    links read undirected.
    """
    ptr, rows = _pointers(pairs)
    node_ids = node_ids.select("node_id")
    if rows <= BROADCAST_NODES:
        ptr = F.broadcast(ptr)
    else:
        tasks = math.ceil(rows / TASK_NODES)
        node_ids, ptr = node_ids.repartition(tasks, "node_id"), ptr.repartition(tasks, "node_id").hint("merge")
    return (node_ids.join(ptr, "node_id", "left")
            .select("node_id", F.coalesce("component_id", "node_id").alias("component_id")))


def largest_components(components: DataFrame, counted_edges: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` components with the most nodes: ``component_id, nodes, edges``.

    Edge rows are first counted per ``src`` (partial aggregation folds hub rows map-side)
    and only then attributed to components, since both ends share a component.
    """
    nodes = components.groupBy("component_id").agg(F.count(F.lit(1)).alias("nodes"))
    per_src = counted_edges.groupBy(F.col("src").alias("node_id")).agg(F.count(F.lit(1)).alias("rows"))
    edges = (per_src.join(components, "node_id")
             .groupBy("component_id").agg(F.sum("rows").alias("edges")))
    zero = F.lit(0).cast("bigint")
    return (nodes.join(edges, "component_id", "left")
            .select("component_id", "nodes", F.coalesce("edges", zero).alias("edges"))
            .orderBy(F.desc("nodes"), F.asc("component_id"))
            .limit(k))
