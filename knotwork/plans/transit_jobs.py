"""Typed paths and components on the transit test network, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``stop_nodes.parquet`` and ``stop_links.parquet``. Only ``LINK``
relationships (track between neighbouring stations) are followed; walks and express links
are ignored, as a typed path query would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from knotwork.operators import components as comp
from knotwork.operators import routes
from knotwork.operators import traversal as tr
from knotwork.plans.tables import transit_graph

TRACK = ["LINK"]

# Station names of the network: two interchanges at opposite ends, and two names that many
# stations share.
FIRST_INTERCHANGE = "Grand Central Interchange"
LAST_INTERCHANGE = "Eastfield Junction"
SHARED_START = "Market Cross"
SHARED_END = "Abbey Halt"

# The ten interchange stations where the lines meet.
INTERCHANGES = [
    "Grand Central Interchange", "Riverside Parkway", "Kingsmoor Junction", "Harbour Square",
    "Old Town Central", "University North", "Airport Parkway", "Canal Street",
    "Westgate Cross", "Eastfield Junction",
]


def shortest_path_typed(spark: SparkSession, data_dir: str, start: str = FIRST_INTERCHANGE,
                        end: str = LAST_INTERCHANGE) -> DataFrame:
    """Fewest-hop LINK-only path between the stations named ``start`` and ``end``."""
    g = transit_graph(spark, data_dir)
    return routes.chain_paths(g.adjacency(TRACK), g.nodes, start, end)


def shortest_path_shared_stop_names(spark: SparkSession, data_dir: str, start: str = SHARED_START,
                                    end: str = SHARED_END) -> DataFrame:
    """LINK-only paths between every pair of stations carrying two widely shared names."""
    return shortest_path_typed(spark, data_dir, start, end)


def path_graph_vertices(spark: SparkSession, data_dir: str, start: str = SHARED_START,
                        end: str = SHARED_END) -> DataFrame:
    """Vertices of each path's drawable graph, keyed by name."""
    return tr.path_graph_vertices(shortest_path_typed(spark, data_dir, start, end))


def path_graph_edges(spark: SparkSession, data_dir: str, start: str = SHARED_START,
                     end: str = SHARED_END) -> DataFrame:
    """Directed previous-to-next steps of each path's drawable graph, keyed by name."""
    return tr.path_graph_edges(shortest_path_typed(spark, data_dir, start, end))


def endpoint_pairs(spark: SparkSession, data_dir: str, start: str = SHARED_START,
                   end: str = SHARED_END) -> DataFrame:
    """Every pairing of a station named ``start`` with a different station named ``end``."""
    g = transit_graph(spark, data_dir)
    return tr.endpoint_pairs(g.nodes_named(start), g.nodes_named(end))


def stop_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The LINK-only connected component (smallest station id) of every station."""
    g = transit_graph(spark, data_dir)
    return comp.connected_components(g.nodes, g.edges_of_type(TRACK).select("src", "dst"))


def interchange_distances(spark: SparkSession, data_dir: str, stations: list[str] | None = None) -> DataFrame:
    """LINK-only hop distances between every pair of the interchange stations (``a_id < b_id``)."""
    g = transit_graph(spark, data_dir)
    hubs = g.nodes.where(F.col("name").isin(stations or INTERCHANGES))
    found, _ = routes.fewest_links(g.adjacency(TRACK), hubs, hubs)
    return (found.where(F.col("start_id") < F.col("node_id"))
            .select(F.col("start_id").alias("a_id"), F.col("node_id").alias("b_id"), F.col("minutes").cast("int").alias("hops")))


def fastest_routes(spark: SparkSession, data_dir: str, start: str = FIRST_INTERCHANGE) -> DataFrame:
    """The LINK-only route of least travel time from the stations named ``start`` to every other station."""
    g = transit_graph(spark, data_dir)
    return routes.fastest_routes(g.edges_of_type(TRACK), g.nodes_named(start))
