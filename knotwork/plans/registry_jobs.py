"""Analyses of the registry graph, each a function of ``(spark, data_dir)``.

``data_dir`` holds ``graph_nodes.parquet``, ``graph_edges.parquet`` and
``jurisdictions.parquet``. Parameters default to names that occur in the registry and can
be overridden by callers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.functions import HOME_COUNTRY
from knotwork.operators import components as comp
from knotwork.operators import degree as deg
from knotwork.operators import neighbors as nb
from knotwork.operators import reports as rep
from knotwork.operators import traversal as tr
from knotwork.plans.tables import registry_graph, table

# Example names from the registry: a nominee company, a corporate director, the largest
# intermediary (about a tenth of all relationship rows) and a widely shared officer name.
NOMINEE = "CORNWALL NOMINEES LIMITED"
DIRECTOR = "TALLIS CORPORATE DIRECTORS LTD."
HUB_AGENT = "HARBOURLIGHT CORPORATE SERVICES S.A."
SHARED_OFFICER_NAME = "THE HOLDER"


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "graph_nodes")


# -- neighbours ---------------------------------------------------------------------------


def connected(spark: SparkSession, data_dir: str, name: str = NOMINEE) -> DataFrame:
    """Neighbour names and relationship types at every node called ``name``."""
    return nb.connected(registry_graph(spark, data_dir), name)


def connected_hub_agent(spark: SparkSession, data_dir: str, name: str = HUB_AGENT) -> DataFrame:
    """Neighbours of the largest intermediary, whose relationships are heavily skewed."""
    return nb.connected(registry_graph(spark, data_dir), name)


# -- countries ----------------------------------------------------------------------------


def country_counts_entity(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Entities per foreign countries value, largest first."""
    return rep.country_counts(_nodes(spark, data_dir), "Entity", home)


def country_counts_intermediary(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Intermediaries per foreign countries value, home prefix stripped after grouping."""
    return rep.country_counts(_nodes(spark, data_dir), "Intermediary", home, strip_home=True)


def country_counts_officer(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Officers per foreign countries value, largest first."""
    return rep.country_counts(_nodes(spark, data_dir), "Officer", home)


def country_counts_all_labels(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Foreign countries values counted for every label in one aggregation."""
    return rep.country_counts_all_labels(_nodes(spark, data_dir), home)


def country_counts_single(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Nodes per single foreign country and label, multi-country values split."""
    return rep.country_counts_single(_nodes(spark, data_dir), home)


def home_connections_by_country(spark: SparkSession, data_dir: str, home: str = HOME_COUNTRY) -> DataFrame:
    """Relationships from home-country nodes to foreign ones, by the foreign countries value."""
    return nb.home_connections_by_country(registry_graph(spark, data_dir), home)


def country_pair_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships between the countries values of their two ends."""
    return nb.country_pair_connections(registry_graph(spark, data_dir))


# -- dates and activity -------------------------------------------------------------------


def time_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete entities with days active, longest first."""
    return rep.time_active(_nodes(spark, data_dir), ascending=False, drop_nulls=True)


def time_active_ascending_keep_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """All entities with days active, shortest first, unknown durations ahead."""
    return rep.time_active(_nodes(spark, data_dir), ascending=True, drop_nulls=False)


def time_active_top(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The twenty longest-active complete entities with five-character names."""
    return rep.time_active_top(_nodes(spark, data_dir), k, ascending=False, drop_nulls=True)


def time_active_top_ascending(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The first twenty entities by ascending days active, unknown durations kept and first."""
    return rep.time_active_top(_nodes(spark, data_dir), k, ascending=True, drop_nulls=False)


def time_active_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, shortest and longest days active per raw countries value."""
    return rep.time_active_by_country(_nodes(spark, data_dir))


def entity_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entity's three dates parsed, with days active."""
    return rep.entity_dates(_nodes(spark, data_dir))


def active_days_by_jurisdiction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entity counts and days-active statistics per registry jurisdiction."""
    return rep.active_days_by_jurisdiction(_nodes(spark, data_dir), table(spark, data_dir, "jurisdictions"))


def approx_active_days_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days active per jurisdiction."""
    return rep.active_days_quantiles(_nodes(spark, data_dir))


def incorporations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities incorporated and inactivated per calendar year."""
    return rep.incorporations_by_year(_nodes(spark, data_dir))


def malformed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw node dates that cannot be read, for correction."""
    return rep.malformed_dates(_nodes(spark, data_dir))


# -- names --------------------------------------------------------------------------------


def namesakes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact names carried by more than one node."""
    return rep.namesakes(_nodes(spark, data_dir))


def namesakes_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names that differ only in case, spacing or Unicode form."""
    return rep.namesakes_normalized(_nodes(spark, data_dir))


def approx_distinct_names_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct names per label."""
    return rep.approx_distinct_names(_nodes(spark, data_dir))


# -- degree -------------------------------------------------------------------------------


def node_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Degree of every node, isolated nodes included."""
    return deg.node_degree(registry_graph(spark, data_dir))


def degree_by_rel_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationships of each type per node."""
    return deg.degree_by_rel_type(registry_graph(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes per label and degree."""
    return deg.degree_distribution(registry_graph(spark, data_dir))


def top_degree(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most connected nodes of the whole graph, whole, with their degree."""
    return deg.top_degree(registry_graph(spark, data_dir), None, k)


def top_degree_by_label(spark: SparkSession, data_dir: str, label: str = "Entities", k: int = 10) -> DataFrame:
    """The ten most connected nodes of one label (the stray plural label by default)."""
    return deg.top_degree(registry_graph(spark, data_dir), label, k)


def top_degree_entity(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most connected entities."""
    return deg.top_degree(registry_graph(spark, data_dir), "Entity", k)


def top_degree_per_label(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten most connected nodes within each label, in one job."""
    return deg.top_degree_per_label(registry_graph(spark, data_dir), k)


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of degree per label."""
    return deg.degree_quantiles(registry_graph(spark, data_dir))


def heavy_hitter_nodes(spark: SparkSession, data_dir: str, support: float = 0.001) -> DataFrame:
    """Nodes holding at least ``support`` of all relationship endpoints, in one bounded pass."""
    return deg.heavy_hitters(registry_graph(spark, data_dir), support)


# -- relationships ------------------------------------------------------------------------


def relationship_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship rows per type and raw role text."""
    return nb.relationship_type_counts(table(spark, data_dir, "graph_edges"))


def label_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relationship rows per type and the labels of their two ends."""
    return nb.label_pair_counts(registry_graph(spark, data_dir))


def parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node pairs joined more than once by the same relationship type."""
    return nb.parallel_edges(registry_graph(spark, data_dir))


def intermediary_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entities served and relationship rows per intermediary."""
    return nb.intermediary_client_counts(registry_graph(spark, data_dir))


# -- paths and components -----------------------------------------------------------------


def hops_from_name(spark: SparkSession, data_dir: str, name: str = NOMINEE) -> DataFrame:
    """Hop distance from the nodes called ``name`` to every node they reach."""
    g = registry_graph(spark, data_dir)
    adj = tr.Adjacency.from_graph(g)
    return tr.hops_from(adj, g.nodes_named(name).select("node_id"))


def shortest_path(spark: SparkSession, data_dir: str, start: str = NOMINEE, end: str = DIRECTOR) -> DataFrame:
    """Fewest-hop, smallest-id path for every pair of nodes named ``start`` and ``end``."""
    g = registry_graph(spark, data_dir)
    return tr.shortest_paths(tr.Adjacency.from_graph(g), g.nodes, start, end)


def shortest_path_namesake_to_hub(spark: SparkSession, data_dir: str, start: str = SHARED_OFFICER_NAME,
                                  end: str = HUB_AGENT) -> DataFrame:
    """Paths from every node sharing a common officer name to the largest intermediary."""
    return shortest_path(spark, data_dir, start, end)


def first_path(spark: SparkSession, data_dir: str, start: str = NOMINEE, end: str = DIRECTOR) -> DataFrame:
    """The single path kept when the names match several endpoint pairs."""
    return tr.first_path(shortest_path(spark, data_dir, start, end))


def registry_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The connected component (smallest member id) of every node."""
    g = registry_graph(spark, data_dir)
    pairs = g.counted_edges().select("src", "dst")
    return comp.connected_components(g.nodes, pairs)


def largest_components(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ten largest components with their node and relationship counts."""
    g = registry_graph(spark, data_dir)
    from knotwork.operators.joins import materialize

    comps = materialize(comp.connected_components(g.nodes, g.counted_edges().select("src", "dst")))
    return comp.largest_components(comps, g.counted_edges(), k)
