"""Degree analyses: per node, per type, distributions, rankings and sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from knotwork.graph import Graph


def node_degree(g: Graph) -> DataFrame:
    """Every node with its label and degree (0 for isolated nodes)."""
    return g.node_degree(None, "label").select("node_id", "label", "degree")


def degree_by_rel_type(g: Graph) -> DataFrame:
    """``(node_id, rel_type, degree)`` for every node and type it has counted rows of."""
    return (g.incidence("rel_type")
            .groupBy("node_id", "rel_type").agg(F.count(F.lit(1)).alias("degree")))


def degree_distribution(g: Graph) -> DataFrame:
    """How many nodes of each label have each degree, degree 0 included."""
    return (node_degree(g).groupBy("label", "degree")
            .agg(F.count(F.lit(1)).alias("nodes")))


def top_degree(g: Graph, label: str | None = None, k: int = 10) -> DataFrame:
    """The ``k`` nodes with the highest degree, whole, with ``degree``; ties by node_id.

    With ``label`` only nodes of that label are ranked, but neighbours of any label count.
    The ranking runs on ``(node_id, degree)`` alone (a top-k, not a global sort); only the
    ``k`` winners are joined back to the full node rows, so that join is bounded by ``k``.
    """
    ranked = g.nodes if label is None else g.nodes_with_label(label)
    winners = (g.node_degree(ranked)
               .orderBy(F.desc("degree"), F.asc("node_id"))
               .limit(k))
    whole = g.nodes.join(F.broadcast(winners), "node_id", "inner")
    return (whole.select(*g.nodes.columns, "degree")
            .orderBy(F.desc("degree"), F.asc("node_id")).limit(k))


def top_degree_per_label(g: Graph, k: int = 10) -> DataFrame:
    """The ``k`` most connected nodes of every label: ``label, rank, node_id, name, degree``.

    ``row_number() <= k`` lets Spark insert a partial group limit before the shuffle, so a
    label holding most nodes sends only ``k`` rows per map task to the final ranking.
    """
    w = Window.partitionBy("label").orderBy(F.desc("degree"), F.asc("node_id"))
    return (g.node_degree(None, "label", "name")
            .withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= k)
            .select("label", "rank", "node_id", "name", "degree"))


def degree_quantiles(g: Graph, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate degree percentiles per label (zeros included): ``label, p50, p90, p99``.

    ``percentile_approx`` keeps a mergeable quantile summary per group, so memory is bounded
    by ``accuracy`` rather than by the size of the largest label.
    """
    pct = F.percentile_approx("degree", list(quantiles), accuracy)
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    out = node_degree(g).groupBy("label").agg(pct.alias("q"))
    return out.select("label", *[F.col("q")[i].cast("bigint").alias(n) for i, n in enumerate(names)])


def heavy_hitters(g: Graph, support: float = 0.001, counters: int | None = None) -> DataFrame:
    """Nodes holding at least ``support`` of all relationship endpoints, with a degree estimate.

    One pass of Misra-Gries summaries: each partition counts its endpoints batch by batch
    with pandas and, whenever it holds more than ``counters`` ids, subtracts the
    ``(counters + 1)``-th largest count from all of them and drops those left at zero or
    below. Each reduction removes at least ``counters + 1`` times what it subtracts, so every
    estimate is low by at most ``N / (counters + 1)`` in total (``N``: all endpoints). The
    summaries are merged by summing, which keeps that bound. Memory per task is bounded by
    ``counters`` plus one batch, never by the size of a hub or of the graph.

    With the default ``counters = 4 / support`` the error stays under ``support · N / 4`` and
    nodes are reported when their estimate reaches ``3/4 · support · N``: every node at or
    above ``support · N`` is reported and none below ``support · N / 2``.
    """
    import pandas as pd

    from knotwork.operators.joins import materialize

    counters = counters or int(4 / support)

    def reduce_counts(counts: pd.Series) -> pd.Series:
        if len(counts) <= counters:
            return counts
        cut = counts.nlargest(counters + 1).iloc[-1]
        return counts[counts > cut] - cut

    def summarize(batches):
        acc = pd.Series(dtype="int64")
        seen = 0
        for pdf in batches:
            seen += len(pdf)
            acc = reduce_counts(acc.add(pdf["node_id"].value_counts(), fill_value=0).astype("int64"))
        ids = pd.array(list(acc.index) + [None], dtype="Int64")
        yield pd.DataFrame({"node_id": ids, "count": list(acc.values) + [seen]})

    ends = g.incidence().select("node_id")
    partial = ends.mapInPandas(summarize, "node_id bigint, count bigint")
    merged = materialize(partial.groupBy("node_id").agg(F.sum("count").alias("count")))
    total = merged.where(F.col("node_id").isNull()).select("count").first()
    n = int(total[0]) if total and total[0] is not None else 0
    return (merged.where(F.col("node_id").isNotNull()
                         & (F.col("count") >= F.lit(0.75 * support * n)))
            .select("node_id", F.col("count").alias("degree_estimate")))
