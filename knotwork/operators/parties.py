"""Duplicate parties merged, the registry cut to one country, and officers' busiest days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.functions import HOME_COUNTRY, parse_registry_date
from knotwork.graph import Graph
from knotwork.operators.components import component_pointers
from knotwork.operators.joins import Bounded

SAME_PARTY = ["same_as", "probably_same_officer_as"]


def _replaced(df: DataFrame, column: str, parties: Bounded) -> DataFrame:
    """``df`` with node ids in ``column`` replaced by their party's."""
    known = parties.for_join().withColumnsRenamed({"node_id": "_node", "component_id": "_party"})
    return (df.join(known, df[column] == F.col("_node"), "left")
            .withColumn(column, F.coalesce("_party", column)).drop("_node", "_party"))


def merge_parties(g: Graph, rel_types: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """The party of every node, and the connected pairs of parties.

    Returns ``(node_id, party_id)`` and distinct ``(a_id, b_id)`` with ``a_id < b_id``. A party is named by its smallest node.
    Only merged nodes are looked up, and edges are reduced to distinct pairs before.
    """
    same = component_pointers(g.edges_of_type(rel_types or SAME_PARTY).select("src", "dst"))
    parties = Bounded(same, g.broadcast_rows)
    members = _replaced(g.nodes.select("node_id", F.col("node_id").alias("party_id")), "party_id", parties)
    pairs = g.counted_edges().select("src", "dst").where("src != dst").distinct()
    joined = _replaced(_replaced(pairs, "src", parties), "dst", parties).where("src != dst")
    return members, joined.select(F.least("src", "dst").alias("a_id"), F.greatest("src", "dst").alias("b_id")).distinct()


def party_sizes(members: DataFrame, pairs: DataFrame) -> DataFrame:
    """``party_id, nodes, connected_parties`` for every party."""
    sizes = members.groupBy("party_id").agg(F.count(F.lit(1)).alias("nodes"))
    ends = (pairs.select(F.explode(F.array("a_id", "b_id")).alias("party_id"))
            .groupBy("party_id").agg(F.count(F.lit(1)).alias("connected_parties")))
    return (sizes.join(ends, "party_id", "left")
            .select("party_id", "nodes", F.coalesce("connected_parties", F.lit(0).cast("bigint")).alias("connected_parties")))


def home_edges(g: Graph, home: str = HOME_COUNTRY) -> DataFrame:
    """Counted edge rows with a home-country node at one end or both, unchanged."""
    ids = Bounded(g.nodes.where(_is_home(home)).select(F.col("node_id").alias("home_id")), g.broadcast_rows)
    e = g.counted_edges()
    at_src = e.join(ids.for_join(), e["src"] == F.col("home_id"), "left_semi")
    others = e.join(ids.for_join(), e["src"] == F.col("home_id"), "left_anti")
    return at_src.unionByName(others.join(ids.for_join(), others["dst"] == F.col("home_id"), "left_semi"))


def _is_home(home: str) -> Column:
    return F.coalesce(F.array_contains(F.split("countries", ";"), home), F.lit(False))


def home_nodes(g: Graph, kept_edges: DataFrame, home: str = HOME_COUNTRY) -> DataFrame:
    """Home-country nodes and those at an end of ``kept_edges``, whole, with ``is_home`` and ``edges``."""
    ends = F.when(F.col("src") == F.col("dst"), F.array("src")).otherwise(F.array("src", "dst"))
    counts = kept_edges.select(F.explode(ends).alias("node_id")).groupBy("node_id").agg(F.count(F.lit(1)).alias("edges"))
    return (g.nodes.withColumn("is_home", _is_home(home)).join(counts, "node_id", "left")
            .where("is_home OR edges IS NOT NULL").withColumn("edges", F.coalesce("edges", F.lit(0).cast("bigint"))))


def peak_appointments(g: Graph) -> DataFrame:
    """``officer_id, peak_entities, first_day``: the most companies an officer served on one day.

    Appointments become one event where a company's service starts and one after it ends. Events are summed for each officer and
    day before the running total, so an officer's rows are bounded by the calendar.
    """
    start, end = parse_registry_date("start_date"), parse_registry_date("end_date")
    dated = (g.edges_of_type(["officer_of"]).select("src", "dst", start.alias("first"), end.alias("last"))
             .where("first IS NOT NULL AND (last IS NULL OR last >= first)").distinct())
    label = g.nodes.where(F.col("label").isin("Officer", "Entity")).select("node_id", "label")
    ends = (dated.join(label.toDF("src", "src_label"), "src").join(label.toDF("dst", "dst_label"), "dst")
            .where("src_label != dst_label"))
    officer_first = F.col("src_label") == "Officer"
    served = ends.select(F.when(officer_first, F.col("src")).otherwise(F.col("dst")).alias("officer_id"),
                         F.when(officer_first, F.col("dst")).otherwise(F.col("src")).alias("entity_id"),
                         "first", F.coalesce("last", F.to_date(F.lit("9999-12-30"))).alias("last"))
    before = (Window.partitionBy("officer_id", "entity_id").orderBy("first", "last")
              .rowsBetween(Window.unboundedPreceding, -1))
    apart = (served.withColumn("first", F.greatest("first", F.date_add(F.max("last").over(before), 1)))
             .where("first <= last"))
    changes = (apart.select("officer_id", F.inline(F.array(
        F.struct(F.col("first").alias("day"), F.lit(1).alias("change")),
        F.struct(F.date_add("last", 1).alias("day"), F.lit(-1).alias("change")))))
        .groupBy("officer_id", "day").agg(F.sum("change").alias("change")))
    running = F.sum("change").over(Window.partitionBy("officer_id").orderBy("day"))
    return (changes.withColumn("serving", running).groupBy("officer_id")
            .agg(F.max("serving").alias("peak_entities"), F.min_by("day", F.struct(-F.col("serving"), F.col("day"))).alias("first_day")))
