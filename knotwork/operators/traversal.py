"""Breadth-first search, shortest paths and the drawable graph of a path.

Search runs level by level as DataFrame joins (the level-synchronous model of Pregel,
Malewicz et al., SIGMOD 2010); the Spark driver only decides when to stop.

* The undirected adjacency is built once, **salted for hubs** and hash-partitioned by
  ``(src, salt)``, then checkpointed with that partitioning. A hub's neighbour list is cut
  into slices of at most ``slice_rows`` rows, each in its own partition, and a frontier row
  at a hub is copied once per slice. Each level then shuffles only the frontier.
* A node is new at level ``k + 1`` only if it is in neither level ``k`` nor ``k - 1``
  (neighbours of an undirected BFS level lie within one level of it), so no growing
  visited set is joined.
* No level holds a path. Searching from the end side, a node keeps the smallest node of the level before that it was
  reached from: its next step. All ways of a level are equally long, so following these steps gives the lexicographically smallest
  shortest path. Searching from the start side, steps are found afterwards, on the shortest ways between wanted pairs only.
* Every level is written to a table in the shared folder and read back, which cuts the
  lineage (each level's plan would otherwise embed the two before it) and survives the loss
  of an executor. Row counts are observed during the write, so a level is one job.
"""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from knotwork.operators.joins import BROADCAST_ROWS, Bounded, materialize, write_measured
from knotwork.session import run_dir

SLICE_ROWS = 50_000
MAX_HUBS = 100_000
PATH_PAIRS = 50_000  # pairs whose growing paths may be broadcast: some MB
PLANNED_STEPS = 8  # steps of a path in one plan; longer paths are stored in between


class Adjacency:
    """Undirected neighbour pairs, salted for hubs and partitioned for repeated joins.

    ``pairs`` holds distinct ``(src, dst)`` in both directions without loops.
    """

    def __init__(self, pairs: DataFrame, slice_rows: int = SLICE_ROWS):
        spark = pairs.sparkSession
        self.partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        base, rows = write_measured(pairs.select("src", "dst"), "adjacency")
        # Hubs are nodes with more than `cut` neighbours; there are at most rows / cut of them,
        # so the hub table is bounded by MAX_HUBS and safe to broadcast.
        self.cut = max(slice_rows, math.ceil(rows / MAX_HUBS))
        deg = base.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        self.hubs, _ = write_measured(
            deg.where(F.col("n") > self.cut)
            .select(F.col("src").alias("node"), F.ceil(F.col("n") / F.lit(self.cut)).cast("int").alias("slices")),
            "hubs")
        hubs = F.broadcast(self.hubs.withColumnRenamed("node", "src"))
        salted = (base.join(hubs, "src", "left")
                  .select("src", "dst",
                          F.when(F.col("slices").isNull(), F.lit(0))
                          .otherwise(F.pmod(F.xxhash64("dst"), F.col("slices"))).cast("int").alias("salt")))
        self.table = materialize(salted.repartition(self.partitions, "src", "salt")
                                 .sortWithinPartitions("src", "salt"))
        self.rows = rows

    @classmethod
    def from_graph(cls, g, rel_types: list[str] | None = None, **kw) -> "Adjacency":
        return cls(g.adjacency(rel_types), **kw)

    def expand(self, frontier: DataFrame, frontier_rows: int | None = None) -> DataFrame:
        """Join frontier rows ``(source_id, node_id, ...)`` to all their neighbours as ``dst``.

        A frontier measured at no more than ``BROADCAST_ROWS`` rows is broadcast, so the
        adjacency is read in place and nothing but the result shuffles; a hub's slices sit in
        different partitions and are joined by different tasks. A larger frontier is copied
        once per slice of its hubs and shuffled to the adjacency's partitioning.
        """
        adj = self.table
        if frontier_rows is not None and frontier_rows <= BROADCAST_ROWS:
            f = F.broadcast(frontier)
            return adj.join(f, adj["src"] == f["node_id"]).drop("src", "salt")
        hubs = F.broadcast(self.hubs.withColumnRenamed("node", "node_id"))
        salted = (frontier.join(hubs, "node_id", "left")
                  .withColumn("salt", F.explode(
                      F.when(F.col("slices").isNull(), F.array(F.lit(0)))
                      .otherwise(F.sequence(F.lit(0), F.col("slices") - 1))))
                  .drop("slices"))
        joined = salted.join(adj, (salted["node_id"] == adj["src"]) & (salted["salt"] == adj["salt"]))
        return joined.drop(adj["salt"]).drop(salted["salt"]).drop("src")


def _seen_side(level: DataFrame, rows: int) -> DataFrame:
    keys = level.select("source_id", "node_id")
    return F.broadcast(keys) if rows <= BROADCAST_ROWS else keys


def bfs(adj: Adjacency, sources: DataFrame, *, next_steps: bool = False,
        targets: DataFrame | Bounded | None = None, max_hops: int | None = None) -> DataFrame:
    """Fewest hops from every source to every node it reaches.

    ``sources``: ``(source_id, node_id)`` rows, normally ``node_id == source_id``.
    ``next_steps`` adds ``next_id``, the smallest neighbour that is one hop nearer to the source. ``targets``: ``(node_id)`` rows (or an already measured
    :class:`Bounded` of them); when given, the search stops as soon as every source has
    reached every target other than itself. Returns
    ``(source_id, node_id, hops[, next_id])`` for ``hops >= 1``.

    Each level is one job: it is written as partition ``hops=<k>`` of a result table in a
    fresh folder under the shared folder, and its row count and target hits are observed
    during that write. Reading the level back cuts the lineage, and a lost executor costs
    at most the level being written. The result is that table.
    """
    spark = sources.sparkSession
    root = run_dir(spark, "bfs")
    keys = ["source_id", "node_id"]
    start = sources.select(*keys).distinct()

    tgt_flags = None
    measures = [F.count(F.lit(1)).alias("rows")]
    tgt = None
    if targets is not None:
        tgt = targets if isinstance(targets, Bounded) else Bounded(targets.select("node_id").distinct())
        tgt_flags = tgt.df.select("node_id").withColumn("_target", F.lit(True))
        tgt_flags = F.broadcast(tgt_flags) if tgt.small else tgt_flags
        start = start.join(tgt_flags, "node_id", "left")
        measures.append(F.count(F.when(F.col("_target"), F.lit(1))).alias("hits"))
    obs = Observation(f"bfs-start-{uuid.uuid4().hex}")
    start.observe(obs, *measures).select(*keys).write.parquet(f"{root}/start")
    cur = spark.read.parquet(f"{root}/start")
    cur_rows = int(obs.get["rows"])
    prev, prev_rows = None, 0

    goal = None
    if tgt is not None:
        # Every (source, target) pair of different nodes is to be found.
        goal = cur_rows * tgt.rows - int(obs.get["hits"])
        if goal <= 0:
            return _empty_levels(cur, next_steps)

    levels = f"{root}/levels"
    found = 0
    hops = 0
    while max_hops is None or hops < max_hops:
        hops += 1
        reached = adj.expand(cur.select(*keys), cur_rows).select("source_id", F.col("dst").alias("node_id"), F.col("node_id").alias("next_id"))
        if next_steps:
            reached = reached.groupBy(*keys).agg(F.min("next_id").alias("next_id"))
        else:
            reached = reached.select(*keys).distinct()
        seen, seen_rows = cur.select(*keys), cur_rows
        if prev is not None:
            seen, seen_rows = seen.unionByName(prev.select(*keys)), seen_rows + prev_rows
        reached = reached.join(_seen_side(seen, seen_rows), keys, "left_anti")
        cols = reached.columns
        obs = Observation(f"bfs-level-{uuid.uuid4().hex}")
        measures = [F.count(F.lit(1)).alias("rows")]
        if tgt_flags is not None:
            reached = reached.join(tgt_flags, "node_id", "left")
            hit = F.col("_target") & (F.col("node_id") != F.col("source_id"))
            measures.append(F.count(F.when(hit, F.lit(1))).alias("hits"))
        path = f"{levels}/hops={hops}"
        level = reached.observe(obs, *measures).select(*cols)
        level.write.parquet(path)
        stats = obs.get
        size = stats["rows"]
        found += stats.get("hits", 0)
        if size == 0:
            break
        prev, prev_rows = cur, cur_rows
        cur, cur_rows = spark.read.schema(level.schema).parquet(path), size
        if goal is not None and found >= goal:
            break
    if hops == 0:
        return _empty_levels(cur, next_steps)
    out = spark.read.parquet(levels).where(F.col("hops") >= 1)
    return out.select("source_id", "node_id", F.col("hops").cast("int").alias("hops"),
                      *(["next_id"] if next_steps else []))


def _empty_levels(start: DataFrame, next_steps: bool) -> DataFrame:
    cols = [F.col("source_id"), F.col("node_id"), F.lit(0).alias("hops")]
    if next_steps:
        cols.append(F.col("node_id").alias("next_id"))
    return start.select(*cols).where(F.lit(False))


def hops_from(adj: Adjacency, start_ids: DataFrame) -> DataFrame:
    """``(start_id, node_id, hops)`` from every start node to every node it reaches."""
    src = start_ids.select(F.col("node_id").alias("source_id"), "node_id")
    return (bfs(adj, src)
            .select(F.col("source_id").alias("start_id"), "node_id", F.col("hops").cast("int")))


def endpoint_pairs(starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Every ``(start_id, end_id)`` with a start node and a different end node.

    The result is by definition the product of the two name groups. The end side is
    measured and broadcast when small, so each task pairs its share of the starts with it.
    """
    s = starts.select(F.col("node_id").alias("start_id")).distinct()
    e = Bounded(ends.select(F.col("node_id").alias("end_id")).distinct())
    return s.join(e.for_join(), F.col("start_id") != F.col("end_id"), "inner")


def _steps_between(adj: Adjacency, pairs: DataFrame, found: DataFrame, longest: int) -> DataFrame:
    """The next step from each node on a shortest way of a pair, for a search that began at the starts.

    Goes back from the ends and keeps only nodes that the search met at the right distance from the pair's start. ``hops`` of the
    result counts what is left to the end.
    """
    root, keys = run_dir(pairs.sparkSession, "steps"), ["start_id", "end_id", "way"]
    starts = pairs.select("start_id", F.col("start_id").alias("node_id"), F.lit(0).alias("hops")).distinct()
    met = found.select(F.col("source_id").alias("start_id"), "node_id", "hops").unionByName(starts)
    cur = pairs.select("start_id", "end_id", F.col("hops").alias("way"), F.col("end_id").alias("node_id"))
    for left in range(1, longest + 1):
        cur, rows = write_measured(cur.where(F.col("way") >= left), "ways")
        near = (adj.expand(cur, rows).groupBy(*keys, "dst").agg(F.min("node_id").alias("next_id"))
                .withColumnRenamed("dst", "node_id").withColumn("hops", F.col("way") - left))
        step = near.join(met, ["start_id", "node_id", "hops"], "left_semi").select(*keys, "node_id", "next_id")
        step.write.parquet(f"{root}/hops={left}")
        cur = pairs.sparkSession.read.schema(step.schema).parquet(f"{root}/hops={left}").drop("next_id")
    return pairs.sparkSession.read.parquet(root)


def _follow(pairs: Bounded, steps: DataFrame, keys: list[str], longest: int) -> DataFrame:
    """Build the path of each pair by following ``steps`` (``keys, node_id, next_id, hops`` left) from its start.

    Pairs join in where their whole way is left, so each distance is read once and all paths end together.
    """
    way = None
    for left in range(longest, 0, -1):
        joining = pairs.df.where(F.col("hops") == left).select(
            "start_id", "end_id", "hops", F.col("start_id").alias("node_id"), F.array("start_id").alias("node_ids"))
        way = joining if way is None else way.unionByName(joining)
        step = steps.where(F.col("hops") == left).select(*keys, "node_id", "next_id")
        way = (step.join(F.broadcast(way) if pairs.small else way, [*keys, "node_id"])
               .select("start_id", "end_id", "hops", F.col("next_id").alias("node_id"),
                       F.concat("node_ids", F.array("next_id")).alias("node_ids")))
        if left % PLANNED_STEPS == 0:
            way, _ = write_measured(way, "paths")
    return way.select("start_id", "end_id", "hops", "node_ids")


def shortest_paths(adj: Adjacency, nodes: DataFrame, start_name: str, end_name: str,
                   max_hops: int | None = None) -> DataFrame:
    """Fewest-hop, lexicographically smallest path for every (start, end) endpoint pair.

    ``start_id, end_id, hops, node_ids, node_names``; unreachable pairs and a node paired with
    itself give no row. The search runs from whichever name matches fewer nodes.
    """
    starts = Bounded(nodes.where(F.col("name") == F.lit(start_name)).select("node_id").distinct())
    ends = Bounded(nodes.where(F.col("name") == F.lit(end_name)).select("node_id").distinct())
    if starts.rows == 0 or ends.rows == 0:
        return with_names(_no_paths(nodes), nodes)
    from_end = ends.rows <= starts.rows
    sources, targets = (ends, starts) if from_end else (starts, ends)
    found = bfs(adj, sources.df.select(F.col("node_id").alias("source_id"), "node_id"), next_steps=from_end,
                targets=targets, max_hops=max_hops)
    near, far = ("end_id", "start_id") if from_end else ("start_id", "end_id")
    pairs = Bounded(found.join(targets.for_join(), "node_id", "left_semi").where(F.col("source_id") != F.col("node_id"))
                    .select(F.col("node_id").alias(far), F.col("source_id").alias(near), F.col("hops").cast("int").alias("hops")),
                    PATH_PAIRS)
    if not pairs.rows:
        return with_names(_no_paths(nodes), nodes)
    longest = pairs.df.agg(F.max("hops")).first()[0]
    if from_end:
        paths = _follow(pairs, found.withColumnRenamed("source_id", "end_id"), ["end_id"], longest)
    else:
        paths = _follow(pairs, _steps_between(adj, pairs.df, found, longest), ["start_id", "end_id"], longest)
    return with_names(paths, nodes)


def _no_paths(nodes: DataFrame) -> DataFrame:
    return nodes.select(F.col("node_id").alias("start_id"), F.col("node_id").alias("end_id"),
                        F.lit(0).alias("hops"), F.array(F.col("node_id")).alias("node_ids")).where(F.lit(False))


def with_names(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    """Attach ``node_names`` (same order as ``node_ids``, nulls kept) to each path."""
    steps = paths.select("start_id", "end_id", F.posexplode("node_ids").alias("pos", "node_id"))
    step_side = Bounded(steps, BROADCAST_ROWS)
    names = nodes.select("node_id", "name")
    named = names.join(step_side.for_join(), "node_id", "inner")
    ordered = (named.groupBy("start_id", "end_id")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "name"))).alias("steps"))
               .select("start_id", "end_id", F.transform("steps", lambda s: s["name"]).alias("node_names")))
    return (paths.join(ordered, ["start_id", "end_id"], "left")
            .select("start_id", "end_id", "hops", "node_ids",
                    F.coalesce("node_names", F.array().cast("array<string>")).alias("node_names")))


def first_path(paths: DataFrame) -> DataFrame:
    """The one path kept when names match several pairs: fewest hops, then smallest id list."""
    return paths.orderBy(F.asc("hops"), F.asc("node_ids"), F.asc("start_id"), F.asc("end_id")).limit(1)


def path_graph_vertices(paths: DataFrame) -> DataFrame:
    """Distinct names of each path, namesakes merged and all nulls one vertex."""
    return paths.select("start_id", "end_id", F.explode(F.array_distinct("node_names")).alias("name"))


def path_graph_edges(paths: DataFrame) -> DataFrame:
    """Distinct directed ``(from_name, to_name)`` steps of each path, keyed by name."""
    later = F.slice("node_names", F.lit(2), F.greatest(F.size("node_names") - 1, F.lit(0)))
    steps = F.transform(later, lambda name, i: F.struct(F.get("node_names", i).alias("from_name"), name.alias("to_name")))
    return paths.select("start_id", "end_id", F.inline(F.array_distinct(steps)))
