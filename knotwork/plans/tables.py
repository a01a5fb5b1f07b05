"""Reading the registry and transit tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.graph import Graph
from knotwork.sources.schemas import DECLARED


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<data_dir>/<name>.parquet``, read with its declared schema."""
    path = f"{data_dir.rstrip('/')}/{name}.parquet"
    declared = DECLARED.get(name)
    reader = spark.read if declared is None else spark.read.schema(declared)
    return reader.parquet(path)


def registry_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The registry graph: ``graph_nodes`` and ``graph_edges``."""
    return Graph(table(spark, data_dir, "graph_nodes"), table(spark, data_dir, "graph_edges"))


def transit_graph(spark: SparkSession, data_dir: str) -> Graph:
    """The transit test network: ``stop_nodes`` and ``stop_links``."""
    return Graph(table(spark, data_dir, "stop_nodes"), table(spark, data_dir, "stop_links"))
