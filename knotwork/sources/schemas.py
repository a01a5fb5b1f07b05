"""Declared schemas of the registry and transit exports.

``loaded_at`` is stored as a zone-free timestamp holding UTC ingest time and is read as a
``timestamp``; sessions run in UTC (see :func:`knotwork.session.local_session`), so the
values read equal the values stored and hour and day buckets are UTC buckets.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in cols])


S, L = StringType(), LongType()

GRAPH_NODES = _schema(
    ("node_id", L), ("label", S), ("name", S), ("countries", S), ("country_codes", S),
    ("jurisdiction", S), ("jurisdiction_description", S), ("incorporation_date", S),
    ("inactivation_date", S), ("struck_off_date", S), ("status", S), ("address", S),
    ("source_id", S), ("valid_until", S), ("note", S), ("loaded_at", TimestampType()),
)

GRAPH_EDGES = _schema(
    ("src", L), ("dst", L), ("rel_type", S), ("link", S), ("start_date", S), ("end_date", S),
    ("source_id", S), ("loaded_at", TimestampType()),
)

STOP_NODES = _schema(
    ("node_id", L), ("name", S), ("station_code", S), ("zone", IntegerType()),
    ("latitude", DoubleType()), ("longitude", DoubleType()),
)

STOP_LINKS = _schema(
    ("src", L), ("dst", L), ("rel_type", S), ("line", S), ("minutes", IntegerType()),
)

JURISDICTIONS = _schema(("code", S), ("description", S), ("home_country", S))

DECLARED = {
    "graph_nodes": GRAPH_NODES,
    "graph_edges": GRAPH_EDGES,
    "stop_nodes": STOP_NODES,
    "stop_links": STOP_LINKS,
    "jurisdictions": JURISDICTIONS,
}
