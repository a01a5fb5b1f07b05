"""Streaming jobs over a folder of exports, each a function of ``(spark, data_dir)``.

The export files ``<name>*.parquet`` in ``data_dir`` are the stream; tables and checkpoints go
to ``job_dir``. Each call processes everything that has arrived since the last one with the same
``job_dir`` and returns the stored result. Without one, a fresh folder under the session's shared folder is
used, and the job starts from the beginning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from knotwork.plans.tables import table
from knotwork.session import run_dir
from knotwork.streaming import jobs as sj


def _source(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}*.parquet"


def _run(spark: SparkSession, job: str, job_dir: str | None) -> tuple[str, str]:
    base = job_dir.rstrip("/") if job_dir else run_dir(spark, job)
    return f"{base}/tables", f"{base}/checkpoint"


def degree_stream_restartable(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Node degrees kept current while relationship rows stream in."""
    out, ck = _run(spark, "degree_stream", job_dir)
    return sj.degree_stream(spark, _source(data_dir, "graph_edges"), table(spark, data_dir, "graph_nodes"), out, ck)


def country_counts_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Entity counts per foreign countries value while node rows stream in."""
    out, ck = _run(spark, "country_counts_stream", job_dir)
    return sj.country_counts_stream(spark, _source(data_dir, "graph_nodes"), out, ck)


def edges_loaded_hourly_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Relationship rows per ingest hour and type."""
    out, ck = _run(spark, "edges_loaded_hourly", job_dir)
    return sj.edges_loaded_hourly(spark, _source(data_dir, "graph_edges"), out, ck)


def nodes_loaded_daily_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Node rows per ingest day and label."""
    out, ck = _run(spark, "nodes_loaded_daily", job_dir)
    return sj.nodes_loaded_daily(spark, _source(data_dir, "graph_nodes"), out, ck)


def distinct_edges_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Each distinct relationship row once, redeliveries dropped."""
    out, ck = _run(spark, "distinct_edges", job_dir)
    return sj.distinct_edges(spark, _source(data_dir, "graph_edges"), out, ck)


def watchlist_connections_stream(spark: SparkSession, data_dir: str, job_dir: str | None = None) -> DataFrame:
    """Alerts for relationship rows touching watched nominee officers."""
    out, ck = _run(spark, "watchlist", job_dir)
    return sj.watchlist_connections(spark, _source(data_dir, "graph_edges"), table(spark, data_dir, "graph_nodes"),
                                    out, ck)
