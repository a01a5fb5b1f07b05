"""Direct neighbours of named nodes and relationship-level summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from knotwork.graph import Graph
from knotwork.operators.joins import Bounded


def connected(g: Graph, name: str) -> DataFrame:
    """Every counted relationship at the nodes named ``name``: ``connected_node, connection_type``.

    One row per edge row and anchor end, from the anchor's side: parallel rows repeat, a
    self-loop names the anchor itself, and an edge between two anchors gives a row for each.
    The anchors are a measured set, broadcast when small, so the edge table is not shuffled
    to find them; the neighbour names come from a shuffle join on the other end's id, which
    spreads a hub's rows over many tasks.
    """
    anchors = Bounded(g.nodes_named(name).select("node_id"), g.broadcast_rows)
    at_anchor = g.incidence("rel_type").join(anchors.for_join(), "node_id", "left_semi")
    names = g.nodes.select(F.col("node_id").alias("other_id"), F.col("name").alias("connected_node"))
    return (at_anchor.join(names, "other_id", "left")
            .select("connected_node", F.col("rel_type").alias("connection_type")))


def relationship_type_counts(edges: DataFrame) -> DataFrame:
    """Rows per ``(rel_type, link)`` over all edge rows; a null link is its own group."""
    return edges.groupBy("rel_type", "link").agg(F.count(F.lit(1)).alias("edges"))


def _tag_both_ends(g: Graph, column: str, *, drop_loops: bool = False) -> DataFrame:
    """Counted rows reduced to ``(rel_type, src_value, dst_value, rows)`` for a node column.

    The dst side is joined first and the rows are then counted per ``(rel_type, src,
    dst_value)``, which partial aggregation collapses map-side; a hub at ``src`` thus
    reaches the second join as a handful of rows instead of all its relationships.
    """
    e = g.counted_edges().select("src", "dst", "rel_type")
    if drop_loops:
        e = e.where(F.col("src") != F.col("dst"))
    vals = g.nodes.select("node_id", column)
    by_dst = (e.join(vals.select(F.col("node_id").alias("dst"), F.col(column).alias("dst_value")), "dst")
              .groupBy("rel_type", "src", "dst_value").agg(F.count(F.lit(1)).alias("rows")))
    return (by_dst.join(vals.select(F.col("node_id").alias("src"), F.col(column).alias("src_value")), "src")
            .select("rel_type", "src_value", "dst_value", "rows"))


def label_pair_counts(g: Graph) -> DataFrame:
    """Counted rows per ``(rel_type, src_label, dst_label)`` in stored direction."""
    return (_tag_both_ends(g, "label")
            .groupBy("rel_type", F.col("src_value").alias("src_label"), F.col("dst_value").alias("dst_label"))
            .agg(F.sum("rows").alias("edges")))


def parallel_edges(g: Graph) -> DataFrame:
    """Unordered node pairs joined by at least two counted rows of one type, in any direction."""
    e = g.counted_edges()
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (e.groupBy(a.alias("node_a"), b.alias("node_b"), F.col("rel_type"))
            .agg(F.count(F.lit(1)).alias("edges"))
            .where(F.col("edges") >= 2))


def country_pair_connections(g: Graph) -> DataFrame:
    """Counted rows between the raw countries values of their ends, as an unordered matrix."""
    t = _tag_both_ends(g, "countries").where(F.col("src_value").isNotNull() & F.col("dst_value").isNotNull())
    return (t.groupBy(F.least("src_value", "dst_value").alias("country_a"),
                      F.greatest("src_value", "dst_value").alias("country_b"))
            .agg(F.sum("rows").alias("connections")))


def home_connections_by_country(g: Graph, home: str = "United States") -> DataFrame:
    """Rows linking a home-country node to a foreign one, counted by the foreign countries value."""
    h = F.lit(home)
    t = _tag_both_ends(g, "countries", drop_loops=True)
    src_home = F.col("src_value") == h
    dst_home = F.col("dst_value") == h
    foreign = (F.when(src_home & F.col("dst_value").isNotNull() & ~dst_home, F.col("dst_value"))
               .when(dst_home & F.col("src_value").isNotNull() & ~src_home, F.col("src_value")))
    return (t.select(foreign.alias("country"), "rows").where(F.col("country").isNotNull())
            .groupBy("country").agg(F.sum("rows").alias("connections")))


def intermediary_client_counts(g: Graph) -> DataFrame:
    """Per intermediary: distinct entities it serves and counted ``intermediary_of`` rows to them."""
    labels = g.nodes.select("node_id", "label")
    inc = g.incidence(rel_types=["intermediary_of"]).where(F.col("node_id") != F.col("other_id"))
    ents = labels.where(F.col("label") == "Entity").select(F.col("node_id").alias("other_id"))
    served = (inc.join(ents, "other_id", "left_semi")
              .groupBy("node_id")
              .agg(F.countDistinct("other_id").alias("entities"), F.count(F.lit(1)).alias("edge_rows")))
    inter = g.nodes_with_label("Intermediary").select("node_id", "name")
    zero = F.lit(0).cast("bigint")
    return (inter.join(served, "node_id", "left")
            .select("node_id", "name",
                    F.coalesce("entities", zero).alias("entities"),
                    F.coalesce("edge_rows", zero).alias("edge_rows")))
