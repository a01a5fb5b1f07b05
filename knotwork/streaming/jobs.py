"""Structured Streaming jobs over the registry exports.

Sources are folders (or glob patterns) of Parquet files read with the declared schema; each
job keeps its progress in a checkpoint folder so it resumes after a stop without losing or
repeating rows. :func:`run_available` processes whatever has arrived and stops, which is how a
scheduled job runs; a long-running service would use a processing-time trigger instead.

State: the counting jobs keep one running count per key in the state store and publish
changed totals to a :class:`~knotwork.streaming.tables.KeyedBatchTable`. Counts are never
expired by a watermark, because late rows (ingested up to weeks behind their neighbours) must
still count in their own hour or day; their keys (hours x types, days x labels, nodes) grow
slowly. Degrees need no state: each batch stores what it adds to them. De-duplication keeps every
distinct row in state by definition, so it uses the RocksDB state store, which holds state on
disk and not in executor memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from knotwork.functions import HOME_COUNTRY
from knotwork.graph import Graph
from knotwork.operators.joins import Bounded
from knotwork.sources.schemas import GRAPH_EDGES, GRAPH_NODES
from knotwork.streaming.tables import KeyedBatchTable

# Nominee officers and directors whose relationships are watched.
WATCHLIST = [
    "CORNWALL NOMINEES LIMITED",
    "ASTERION DIRECTORS INC.",
    "BRAMBLE SECRETARIES LTD.",
    "KESTREL NOMINEE SHAREHOLDERS S.A.",
    "TALLIS CORPORATE DIRECTORS LTD.",
]


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
STATE_IN_MEMORY = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
STATE_ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk, unless the session names a state store of its own."""
    own = spark.conf.get(STATE_STORE, STATE_IN_MEMORY)
    if not own.endswith("HDFSBackedStateStoreProvider"):
        yield
        return
    spark.conf.set(STATE_STORE, STATE_ON_DISK)
    try:
        yield
    finally:
        spark.conf.set(STATE_STORE, own)


def read_stream(spark: SparkSession, source: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files at ``source`` (folder or glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def run_available(query: StreamingQuery) -> None:
    """Wait for a query started with ``availableNow`` to finish, surfacing its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _ends(edges: DataFrame, *columns: str) -> DataFrame:
    src, dst = F.col("src"), F.col("dst")
    fwd = F.struct(src.alias("node_id"), dst.alias("other_id"))
    back = F.struct(dst.alias("node_id"), src.alias("other_id"))
    return edges.select(F.inline(F.when(src == dst, F.array(fwd)).otherwise(F.array(fwd, back))), *columns)


def _keyed_counts(spark: SparkSession, counts: DataFrame, keys: list[str], out_dir: str,
                  checkpoint: str, name: str) -> DataFrame:
    table = KeyedBatchTable(f"{out_dir}/{name}", keys)
    table.create(spark, counts.schema)
    q = (counts.writeStream.outputMode("update")
         .option("checkpointLocation", f"{checkpoint}/{name}")
         .foreachBatch(table.write_batch)
         .trigger(availableNow=True)
         .start())
    run_available(q)
    return table.read(spark)


def degree_stream(spark: SparkSession, edges_source: str, nodes: DataFrame, out_dir: str,
                  checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep a stored table of node degrees current as relationship rows arrive.

    Counted rows (both ends known) add one to each distinct end. Each batch stores these increments, counted before they are
    shuffled, so a hub's rows are spread over tasks. The batch's distinct ends are looked up among the nodes, once each.
    Restarting from the same checkpoint resumes after the last committed batch; a replayed one rewrites its own increments.
    """
    table = KeyedBatchTable(f"{out_dir}/degree_increments", ["node_id"], summed=True)
    table.create(spark, StructType().add("node_id", "long").add("degree", "long"))

    def add(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(Graph(nodes, batch).degrees(), batch_id)

    run_available(read_stream(spark, edges_source, GRAPH_EDGES, max_files_per_trigger)
                  .writeStream.option("checkpointLocation", f"{checkpoint}/degree_increments")
                  .foreachBatch(add).trigger(availableNow=True).start())
    return table.read(spark)


def country_counts_stream(spark: SparkSession, nodes_source: str, out_dir: str, checkpoint: str,
                          home: str = HOME_COUNTRY, max_files_per_trigger: int | None = None) -> DataFrame:
    """Entities per foreign countries value, maintained as node rows arrive."""
    nodes = read_stream(spark, nodes_source, GRAPH_NODES, max_files_per_trigger)
    c = F.col("countries")
    counts = (nodes.where((F.col("label") == "Entity") & c.isNotNull() & (c != F.lit(home)))
              .groupBy(c.alias("country")).agg(F.count(F.lit(1)).alias("count")))
    return _keyed_counts(spark, counts, ["country"], out_dir, checkpoint, "country_counts")


def edges_loaded_hourly(spark: SparkSession, edges_source: str, out_dir: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Relationship rows per ingest hour and type; late rows count in their own hour."""
    edges = read_stream(spark, edges_source, GRAPH_EDGES, max_files_per_trigger)
    counts = (edges.groupBy(F.window("loaded_at", "1 hour").start.alias("window_start"), "rel_type")
              .agg(F.count(F.lit(1)).alias("edges")))
    return _keyed_counts(spark, counts, ["window_start", "rel_type"], out_dir, checkpoint, "hourly")


def nodes_loaded_daily(spark: SparkSession, nodes_source: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Node rows per ingest day and label; late rows count in their own day."""
    nodes = read_stream(spark, nodes_source, GRAPH_NODES, max_files_per_trigger)
    counts = (nodes.groupBy(F.window("loaded_at", "1 day").start.cast("date").alias("day"), "label")
              .agg(F.count(F.lit(1)).alias("nodes")))
    return _keyed_counts(spark, counts, ["day", "label"], out_dir, checkpoint, "daily")


def distinct_edges(spark: SparkSession, edges_source: str, out_dir: str, checkpoint: str,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the first copy of every distinct relationship row (all columns, nulls equal)."""
    edges = read_stream(spark, edges_source, GRAPH_EDGES, max_files_per_trigger)
    with state_on_disk(spark):
        q = (edges.dropDuplicates(GRAPH_EDGES.fieldNames())
             .writeStream.outputMode("append").format("parquet")
             .option("path", f"{out_dir}/distinct_edges")
             .option("checkpointLocation", f"{checkpoint}/distinct_edges")
             .trigger(availableNow=True)
             .start())
    run_available(q)
    return spark.read.schema(GRAPH_EDGES).parquet(f"{out_dir}/distinct_edges")


def watchlist_connections(spark: SparkSession, edges_source: str, nodes: DataFrame, out_dir: str,
                          checkpoint: str, names: list[str] | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Append an alert for every counted relationship row at a node named on the watch list."""
    watched = Bounded(nodes.where(F.col("name").isin(names or WATCHLIST))
                      .select(F.col("node_id"), F.col("name").alias("watched_name")))
    edges = read_stream(spark, edges_source, GRAPH_EDGES, max_files_per_trigger)
    # Few rows touch a watched node; only these are checked for a known node at their other end.
    touching = _ends(edges, "rel_type", "loaded_at").join(watched.for_join(), "node_id")
    known = nodes.select(F.col("node_id").alias("other_id")).distinct()
    alerts = (touching.join(known, "other_id", "left_semi")
              .select(F.col("node_id").alias("watched_id"), "watched_name", "other_id", "rel_type", "loaded_at"))
    q = (alerts.writeStream.outputMode("append").format("parquet")
         .option("path", f"{out_dir}/alerts")
         .option("checkpointLocation", f"{checkpoint}/alerts")
         .trigger(availableNow=True)
         .start())
    run_available(q)
    return spark.read.schema(alerts.schema).parquet(f"{out_dir}/alerts")
