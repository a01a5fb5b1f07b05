"""The property graph: two DataFrames, ``nodes`` and ``edges``.

``nodes`` needs ``node_id`` (bigint); ``label``, ``name`` and any other property are
ordinary columns. ``edges`` needs ``src``, ``dst`` and ``rel_type`` and is a bag: two equal
rows are two parallel relationships. Every analysis reads edges without direction.

An edge row *counts* only when both its ends are node ids. Rather than joining the whole
edge table to the node table twice (a shuffle of the largest table, skewed by hubs), the
graph first finds the endpoint ids that are not nodes, a small set in practice, and
anti-joins edges against it, broadcasting it when its measured size allows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators.joins import BROADCAST_ROWS, Bounded
from knotwork.session import small_tasks


class Graph:
    """A property graph held as a node DataFrame and an edge DataFrame.

    Only ``node_id`` is required of nodes (labels and names are needed by the analyses that
    read them), so the transit network with its stations and links is a ``Graph`` too.
    """

    def __init__(self, nodes: DataFrame, edges: DataFrame, *, broadcast_rows: int = BROADCAST_ROWS):
        missing = {"node_id"} - set(nodes.columns)
        missing |= {"src", "dst", "rel_type"} - set(edges.columns)
        if missing:
            raise ValueError(f"graph tables lack columns: {sorted(missing)}")
        self.nodes = nodes
        self.edges = edges
        self.broadcast_rows = broadcast_rows
        self._unknown: Bounded | None = None
        self._counted: DataFrame | None = None

    @property
    def spark(self) -> SparkSession:
        return self.nodes.sparkSession

    def sql(self, query: str, **values) -> DataFrame:
        """Run a read-only query over the views ``nodes`` and ``edges``.

        ``values`` are bound to the markers ``:name`` in the text, so quotes in them are
        harmless. The query stands in parentheses below the views, where only a SELECT is valid.
        """
        tables = {"nodes": self.nodes, "edges": self.edges}
        views = {name: f"{name}_{uuid.uuid4().hex}" for name in tables}
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(views[name])
            scope = ", ".join(f"{name} AS (SELECT * FROM {view})" for name, view in views.items())
            return self.spark.sql(f"WITH {scope} SELECT * FROM (\n{query}\n)", args=values)
        finally:  # the result is resolved and needs the views no more
            for view in views.values():
                self.spark.catalog.dropTempView(view)

    # -- scans -------------------------------------------------------------------------

    def nodes_with_label(self, label: str) -> DataFrame:
        """Nodes whose label equals ``label`` exactly; an unknown label gives no rows."""
        return self.nodes.where(F.col("label") == F.lit(label))

    def nodes_named(self, name: str) -> DataFrame:
        """Nodes whose name equals ``name`` exactly (case, spacing and Unicode form matter)."""
        return self.nodes.where(F.col("name") == F.lit(name))

    def edges_of_type(self, rel_types: list[str] | None) -> DataFrame:
        """Counted edge rows, restricted to the given relationship types when any are given."""
        e = self.counted_edges()
        return e if not rel_types else e.where(F.col("rel_type").isin(list(rel_types)))

    # -- counted edges -----------------------------------------------------------------

    def unknown_ids(self) -> Bounded:
        """Endpoint ids that match no node, materialized with their count."""
        if self._unknown is None:
            e = self.edges
            ends = (e.select(F.col("src").alias("id"))
                    .union(e.select(F.col("dst").alias("id")))
                    .where(F.col("id").isNotNull())
                    .distinct())
            ids = self.nodes.select(F.col("node_id").alias("id")).where(F.col("id").isNotNull())
            with small_tasks(self.spark):
                self._unknown = Bounded(ends.join(ids, "id", "left_anti"), self.broadcast_rows)
        return self._unknown

    def counted_edges(self) -> DataFrame:
        """Edge rows whose src and dst are both node ids, repeats and self-loops kept."""
        if self._counted is None:
            e = self.edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
            unknown = self.unknown_ids()
            if unknown.rows > 0:
                u = unknown.for_join()
                e = e.join(u, e["src"] == u["id"], "left_anti")
                e = e.join(u, e["dst"] == u["id"], "left_anti")
            self._counted = e
        return self._counted

    def incidence(self, *columns: str, rel_types: list[str] | None = None) -> DataFrame:
        """One row per counted edge row and each distinct end: ``node_id``, ``other_id``, ``columns``.

        A self-loop gives one row whose other end is the node itself.
        """
        e = self.edges_of_type(rel_types)
        src, dst = F.col("src"), F.col("dst")
        fwd = F.struct(src.alias("node_id"), dst.alias("other_id"))
        back = F.struct(dst.alias("node_id"), src.alias("other_id"))
        ends = F.when(src == dst, F.array(fwd)).otherwise(F.array(fwd, back))
        return e.select(F.inline(ends), *columns)

    def adjacency(self, rel_types: list[str] | None = None) -> DataFrame:
        """Distinct undirected neighbour pairs ``(src, dst)`` in both directions, loops dropped."""
        inc = self.incidence(rel_types=rel_types)
        return (inc.where(F.col("node_id") != F.col("other_id"))
                .select(F.col("node_id").alias("src"), F.col("other_id").alias("dst"))
                .distinct())

    # -- degree ------------------------------------------------------------------------

    def degrees(self, rel_types: list[str] | None = None) -> DataFrame:
        """``(node_id, degree)`` for nodes with at least one counted edge row.

        Counted per end with map-side partial aggregation, so a hub's rows are combined
        before the shuffle instead of landing on one task.
        """
        return (self.incidence(rel_types=rel_types)
                .groupBy("node_id").agg(F.count(F.lit(1)).alias("degree")))

    def node_degree(self, nodes: DataFrame | None = None, *columns: str) -> DataFrame:
        """Every node of ``nodes`` (default: all) with its degree, 0 when it has no edge row."""
        base = (self.nodes if nodes is None else nodes).select("node_id", *columns)
        return (base.join(self.degrees(), "node_id", "left")
                .withColumn("degree", F.coalesce(F.col("degree"), F.lit(0).cast("bigint"))))
