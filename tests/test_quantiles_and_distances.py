"""Interchange distances against a plain search, and approximate quantiles against exact ranks."""

from __future__ import annotations

import collections

from helpers import adjacency, distances, rows

from knotwork.plans import registry_jobs, transit_jobs
from knotwork.plans.tables import table, transit_graph


def test_interchange_distances_equal_plain_search(spark, sf0001):
    g = transit_graph(spark, sf0001)
    nodes = {r["node_id"]: r["name"] for r in g.nodes.select("node_id", "name").collect()}
    links = [(r["src"], r["dst"]) for r in g.edges.where("rel_type = 'LINK'").collect()]
    adj, hubs = adjacency(nodes, links), sorted(n for n, name in nodes.items() if name in transit_jobs.INTERCHANGES)
    expected = {(a, b, d[b]) for a in hubs for d in [distances(adj, a)] for b in hubs if a < b and b in d}
    assert set(rows(transit_jobs.interchange_distances(spark, sf0001))) == expected


def check_ranks(found, values, shares) -> None:
    """Each quantile of a group stands at its share of the group's sorted values."""
    groups = collections.defaultdict(list)
    for group, value in values.collect():
        groups[group].append(value)
    quantiles = {row[0]: row[-len(shares):] for row in rows(found)}
    assert groups and groups.keys() <= quantiles.keys()
    for group, known in groups.items():
        for share, quantile in zip(shares, quantiles[group]):
            below, upto = sum(v < quantile for v in known), sum(v <= quantile for v in known)
            assert below - 1 <= share * len(known) <= upto + 1


def test_degree_quantiles_lie_at_their_rank(spark, sf0001):
    degrees = registry_jobs.node_degree(spark, sf0001).select("label", "degree")
    check_ranks(registry_jobs.approx_degree_quantiles(spark, sf0001), degrees, (0.5, 0.9, 0.99))


def test_active_days_quantiles_lie_at_their_rank(spark, sf0001):
    nodes = table(spark, sf0001, "graph_nodes").select("node_id", "jurisdiction")
    days = (registry_jobs.entity_dates(spark, sf0001).where("active_days IS NOT NULL").join(nodes, "node_id")
            .select("jurisdiction", "active_days"))
    check_ranks(registry_jobs.approx_active_days_quantiles(spark, sf0001), days, (0.5, 0.9))
