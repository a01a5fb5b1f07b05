"""Streaming jobs resume from their checkpoint without losing or double counting rows."""

from __future__ import annotations

import collections

import pytest
from fixture_graph import EDGES, edges_frame, nodes_frame
from helpers import rows
from pyspark.sql import functions as F

from knotwork.streaming import jobs as sj
from knotwork.streaming.tables import KeyedBatchTable


def _batch_degrees():
    ids = {n for n in range(1, 10)}
    deg = collections.Counter()
    for s, d, _ in EDGES:
        if s in ids and d in ids:
            deg[s] += 1
            if s != d:
                deg[d] += 1
    return dict(deg)


def test_degree_stream_survives_restarts(spark, tmp_path):
    src, out, ck = str(tmp_path / "in"), str(tmp_path / "out"), str(tmp_path / "ck")
    edges = edges_frame(spark).withColumn("part", F.monotonically_increasing_id() % 3)
    nodes = nodes_frame(spark)
    for part in range(3):
        edges.where(F.col("part") == part).drop("part").coalesce(1).write.parquet(f"{src}/part={part}")
        first = rows(sj.degree_stream(spark, f"{src}/part=*", nodes, out, ck))
    # A further run with nothing new changes nothing.
    again = rows(sj.degree_stream(spark, f"{src}/part=*", nodes, out, ck))
    assert dict(first) == dict(again) == _batch_degrees()


def test_distinct_edges_stream_keeps_one_copy_across_restarts(spark, tmp_path):
    src, out, ck = (str(tmp_path / name) for name in ("in", "out", "ck"))
    before = spark.conf.get(sj.STATE_STORE)
    edges_frame(spark).where("src < 3").coalesce(1).write.parquet(f"{src}/a")
    sj.distinct_edges(spark, f"{src}/*", out, ck)
    edges_frame(spark).coalesce(1).write.parquet(f"{src}/b")
    assert sj.distinct_edges(spark, f"{src}/*", out, ck).count() == len(set(EDGES))
    assert spark.conf.get(sj.STATE_STORE) == before
    # The state store on disk keeps archives and change logs, the one in memory delta files.
    kept = {path.suffix for path in (tmp_path / "ck").glob("distinct_edges/state/0/*/*")}
    assert kept & {".zip", ".changelog"} and ".delta" not in kept


@pytest.mark.parametrize("summed", [False, True])
def test_folded_table_equals_its_batches(spark, tmp_path, summed):
    table = KeyedBatchTable(str(tmp_path / "t"), ["k"], summed, fold_every=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("c", 4)], [("b", 5), ("a", 6)], [("c", 7)]]
    table.create(spark, spark.createDataFrame(batches[0], "k string, n long").schema)
    want = {}
    for i, batch in enumerate(batches):
        for _ in range(2):  # as when a batch is replayed after a failure
            table.write_batch(spark.createDataFrame(batch, "k string, n long"), i)
        want |= {k: n + (want.get(k, 0) if summed else 0) for k, n in batch}
        assert dict(table.read(spark).collect()) == want
    assert table.folded(spark) == [1, 3]


def test_hourly_counts_keep_late_rows(spark, tmp_path):
    src = str(tmp_path / "in")
    late = edges_frame(spark).withColumn(
        "loaded_at", F.when(F.col("src") == 1, F.lit("2016-03-01 05:10:00")).otherwise(F.lit("2016-03-02 07:00:00"))
        .cast("timestamp"))
    late.where(F.col("src") != 1).coalesce(1).write.parquet(f"{src}/a")
    late.where(F.col("src") == 1).coalesce(1).write.parquet(f"{src}/b")
    got = rows(sj.edges_loaded_hourly(spark, f"{src}/*", str(tmp_path / "out"), str(tmp_path / "ck")))
    hours = collections.Counter()
    for w, _, n in got:
        hours[w] += n
    early = sum(1 for s, _, _ in EDGES if s == 1)
    assert hours == {"2016-03-01 05:00:00": early, "2016-03-02 07:00:00": len(EDGES) - early}
