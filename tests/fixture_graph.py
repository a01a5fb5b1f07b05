"""A small registry graph written by the tests, with the odd rows the analyses must handle.

All names, countries and dates are made up for the tests. The graph holds parallel and
reversed relationships, a self-loop, a relationship to an unknown node, an isolated node,
a node without a name, namesakes, a trailing-space spelling, the stray label ``Entities``
and malformed dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.sources.schemas import GRAPH_EDGES, GRAPH_NODES, JURISDICTIONS, STOP_LINKS, STOP_NODES

NODES = [
    dict(node_id=1, label="Entity", name="ALPHA LTD", countries="United States",
         incorporation_date="5-JUN-99", inactivation_date="05-jun-01", jurisdiction="BVI"),
    dict(node_id=2, label="Entity", name="BETA LTD", countries="United States;Samoa",
         incorporation_date="31-FEB-06", jurisdiction="BVI"),
    dict(node_id=3, label="Officer", name="THE HOLDER", countries="Samoa;United States"),
    dict(node_id=4, label="Officer", name="THE HOLDER", countries="Panama"),
    dict(node_id=5, label="Intermediary", name="AGENT", countries="United States;Panama"),
    dict(node_id=6, label="Intermediary", name="AGENT TWO", countries="United States;Panama"),
    dict(node_id=7, label="Address", name=None, countries=None),
    dict(node_id=8, label="Entity", name="ALPHA LTD ", countries=None,
         incorporation_date="1-Jan-2006", inactivation_date="12-DEC-20", jurisdiction=None),
    dict(node_id=9, label="Entities", name="GAMMA", countries="Panama"),
]

EDGES = [
    (1, 3, "officer_of"), (1, 3, "officer_of"), (3, 1, "officer_of"), (1, 1, "similar"),
    (2, 4, "officer_of"), (5, 1, "intermediary_of"), (5, 2, "intermediary_of"),
    (2, 99, "registered_address"), (4, 5, "connected_to"), (9, 6, "intermediary_of"),
    (6, 9, "intermediary_of"), (2, 3, "officer_of"),
]

DEGREES = {1: 5, 2: 3, 3: 4, 4: 2, 5: 3, 6: 2, 7: 0, 8: 0, 9: 2}

# Stations of a made-up transit line with a walk shortcut that typed paths must ignore.
STOPS = [(101, "Market Cross"), (102, "Mill Lane"), (103, "Abbey Halt"), (104, "Market Cross"),
         (105, "Abbey Halt"), (106, None)]
LINKS = [(101, 102, "LINK"), (102, 103, "LINK"), (103, 104, "LINK"), (101, 103, "WALK"),
         (104, 104, "LINK"), (105, 106, "LINK"), (101, 102, "LINK"), (102, 999, "LINK")]


def _frame(spark: SparkSession, records: list[dict], schema) -> DataFrame:
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in records], schema)


def nodes_frame(spark: SparkSession) -> DataFrame:
    return _frame(spark, NODES, GRAPH_NODES)


def edges_frame(spark: SparkSession) -> DataFrame:
    recs = [dict(src=s, dst=d, rel_type=t) for s, d, t in EDGES]
    return _frame(spark, recs, GRAPH_EDGES)


def write_tables(spark: SparkSession, folder: str) -> str:
    """Write the fixture as ``<table>.parquet`` folders under ``folder`` and return it."""
    nodes_frame(spark).coalesce(1).write.parquet(f"{folder}/graph_nodes.parquet")
    edges_frame(spark).coalesce(1).write.parquet(f"{folder}/graph_edges.parquet")
    _frame(spark, [dict(code="BVI", description="British Virgin Islands")], JURISDICTIONS) \
        .write.parquet(f"{folder}/jurisdictions.parquet")
    _frame(spark, [dict(node_id=i, name=n) for i, n in STOPS], STOP_NODES) \
        .write.parquet(f"{folder}/stop_nodes.parquet")
    _frame(spark, [dict(src=s, dst=d, rel_type=t) for s, d, t in LINKS], STOP_LINKS) \
        .write.parquet(f"{folder}/stop_links.parquet")
    return folder
