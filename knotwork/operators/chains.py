"""Contraction of long chains, such as the tracks between stations.

Searching a network of them level by level takes as many jobs as the longest path has steps. Here, each chain of
nodes with just two neighbours becomes one link that knows its nodes, so that :mod:`knotwork.operators.routes` can search from junction to
junction. Named end points stay junctions.

Contraction follows all chains at once by pointer doubling: each directed step knows the step it leads to, and
in every round leads twice as far. A chain of ``n`` nodes is followed in ``log2(n)`` rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.operators.joins import write_measured


def follow_chains(pairs: DataFrame, kept: DataFrame, *sums: str) -> DataFrame:
    """The last step ``(to_src, to_dst)`` of the chain that each directed step ``(src, dst)`` is on, and how ``far`` it is.

    ``pairs``: distinct ``(src, dst)`` in both directions without loops. ``kept``: ``(node_id)`` rows that end chains, as junctions do.
    Columns of ``pairs`` named in ``sums`` are added up from the step to the last one, both included. Rings without a junction vanish.
    """
    pairs, _ = write_measured(pairs.select("src", "dst", *sums), "pairs")
    ends = pairs.groupBy("src").agg(F.count(F.lit(1)).alias("n"), F.min("dst").alias("low"), F.max("dst").alias("high"))
    inner = (ends.where("n = 2").join(kept.select(F.col("node_id").alias("src")), "src", "left_anti")
             .select(F.col("src").alias("mid"), "low", "high"))
    # Step (src, dst) leads to (to_src, to_dst), `far` steps on; a step into a junction leads to itself.
    state, open_steps = write_measured(
        pairs.join(inner, F.col("dst") == F.col("mid"), "left")
        .select("src", "dst", F.when(F.col("mid").isNull(), F.col("src")).otherwise(F.col("dst")).alias("to_src"),
                F.when(F.col("mid").isNull(), F.col("dst")).when(F.col("src") == F.col("low"), F.col("high"))
                .otherwise(F.col("low")).alias("to_dst"),
                F.col("mid").isNotNull().cast("long").alias("far"), F.col("mid").isNull().alias("done"), *sums),
        "chains", "NOT done")
    before = None
    while open_steps and open_steps != before:  # only steps around rings stay open
        before = open_steps
        further = state.select(F.col("src").alias("to_src"), F.col("dst").alias("to_dst"), F.col("to_src").alias("next_src"),
                               F.col("to_dst").alias("next_dst"), F.col("far").alias("more"), F.col("done").alias("ends"),
                               *[F.col(c).alias(f"more_{c}") for c in sums])
        moved = (state.where("NOT done").join(further, ["to_src", "to_dst"])
                 .select("src", "dst", F.col("next_src").alias("to_src"), F.col("next_dst").alias("to_dst"),
                         (F.col("far") + F.col("more")).alias("far"), F.col("ends").alias("done"),
                         *[(F.col(c) + F.col(f"more_{c}")).alias(c) for c in sums]))
        state, open_steps = write_measured(state.where("done").unionByName(moved), "chains", "NOT done")
    return state.where("done").drop("done")


def without_dead_ends(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """``pairs`` without branches that lead to none of the ``kept`` nodes: no shortest path between these enters one.

    Branches of branches go in later rounds. These end when few are left, since a search gives the same paths with them.
    """
    steps, _ = write_measured(follow_chains(pairs, kept), "steps")
    chains, count = write_measured(steps.groupBy("to_src", "to_dst").agg(F.max_by("src", "far").alias("from_id")), "branches")
    before = None
    while count and (before is None or count < 0.98 * before):
        before = count
        ends = (chains.groupBy(F.col("to_dst").alias("node_id")).agg(F.count(F.lit(1)).alias("n")).where("n = 1")
                .join(kept, "node_id", "left_anti").select("node_id"))
        chains, count = write_measured(chains.join(ends, F.col("to_dst") == F.col("node_id"), "left_anti")
                                       .join(ends, F.col("from_id") == F.col("node_id"), "left_anti"), "branches")
    return steps.join(chains, ["to_src", "to_dst"], "left_semi").select("src", "dst")


def timed_chains(pairs: DataFrame, starts: DataFrame) -> DataFrame:
    """Chains in both directions: ``from_id, first_id, to_id, minutes, steps, inner``.

    ``inner`` lists the stations between the ends, each with its ``minutes`` from ``from_id``.
    """
    ways = (follow_chains(pairs, starts, "minutes").groupBy("to_src", F.col("to_dst").alias("to_id"))
            .agg(F.sort_array(F.collect_list(F.struct("far", "src", "minutes")), asc=False).alias("way")))
    return write_measured(ways.select(
        F.expr("way[0].src").alias("from_id"), F.expr("coalesce(get(way, 1).src, to_id)").alias("first_id"), "to_id",
        F.expr("way[0].minutes").alias("minutes"), F.size("way").cast("long").alias("steps"),
        F.expr("transform(slice(way, 2, size(way)), w -> struct(w.src AS node_id, way[0].minutes - w.minutes AS minutes))")
        .alias("inner")), "timed_chains")[0]
