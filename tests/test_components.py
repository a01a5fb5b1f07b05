"""Connected components of graphs too large to broadcast, with hubs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from knotwork.operators import components as comp
from knotwork.session import SMALL_TASKS, small_tasks


def test_components_beyond_the_broadcast_bound(spark, monkeypatch):
    monkeypatch.setattr(comp, "BROADCAST_NODES", 5)
    monkeypatch.setattr(comp, "HUB_ROWS", 10)
    links = ([(40, i) for i in range(10, 70)] + [(i, i + 1) for i in range(100, 130)] + [(200, i) for i in range(150, 190)]
             + [(7, 7), (300, 301), (301, 300), (300, 301)])
    nodes = spark.createDataFrame([(i,) for i in {7, 8} | {n for link in links for n in link}], "node_id long")
    found = comp.connected_components(nodes, spark.createDataFrame(links, "src long, dst long"))
    wanted = {7: 7, 8: 8, 300: 300, 301: 300, 200: 150} | {i: 10 for i in range(10, 70)} | {i: 100 for i in range(100, 131)}
    assert {tuple(r) for r in found.collect()} == set((wanted | {i: 150 for i in range(150, 190)}).items())
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_pairs_at_a_hub_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(comp, "BROADCAST_NODES", 5)
    monkeypatch.setattr(comp, "HUB_ROWS", 100)
    star = spark.range(10, 4010, 1, 4).select(F.col("id").alias("v"), F.lit(3).cast("long").alias("p"))
    e, (rows, _) = comp._stored(star.unionByName(spark.range(5000, 5020, 1, 1).select(F.col("id").alias("v"), (F.col("id") - 4000).alias("p"))))
    joined = comp._with_smallest(e, rows, "p", *comp._smallest(e))
    tasks = joined.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r["n"] for r in tasks) == 4020 and max(r["n"] for r in tasks) <= 1000
    assert {(r["v"], r["m"]) for r in joined.where("m IS NOT NULL").collect()} == {(i, 3) for i in range(5000, 5020)}


def test_few_pairs_are_stored_in_one_file(spark, monkeypatch):
    files = []
    stored = comp._stored

    def counted(*args):
        df, found = stored(*args)
        files.append(len(df.inputFiles()))
        return df, found

    monkeypatch.setattr(comp, "_stored", counted)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = comp.component_pointers(spark.range(1, 100).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
        assert {tuple(r) for r in found.collect()} == {(i, 1) for i in range(2, 101)}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(files) > 4 and set(files[1:]) == {1}


def test_tasks_do_not_grow_with_the_graph(spark, monkeypatch):
    monkeypatch.setattr(comp, "BROADCAST_NODES", 5)
    monkeypatch.setattr(comp, "TASK_NODES", 100)
    links = spark.range(4000).select(F.col("id").alias("src"), (F.col("id") - F.col("id") % 10).alias("dst"))
    found = comp.connected_components(spark.range(4000).withColumnRenamed("id", "node_id"), links)
    tasks = found.groupBy(F.spark_partition_id()).agg(F.count(F.lit(1)).alias("n")).collect()
    assert sum(r["n"] for r in tasks) == 4000 and max(r["n"] for r in tasks) <= 500
    assert found.where("component_id != node_id - node_id % 10").count() == 0


def test_searches_run_in_small_tasks_and_settings_return(spark, monkeypatch):
    key, inside, stored = "spark.sql.files.maxPartitionBytes", set(), comp._stored

    def seen(*args):
        inside.add(spark.conf.get(key))
        return stored(*args)

    monkeypatch.setattr(comp, "_stored", seen)
    spark.conf.set(key, "77m")
    try:
        comp.component_pointers(spark.range(9).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")))
        assert inside == {SMALL_TASKS[key]} and spark.conf.get(key) == "77m"
    finally:
        spark.conf.unset(key)
    unset = [k for k in SMALL_TASKS if spark.conf.get(k, None) is None]
    with pytest.raises(ValueError), small_tasks(spark):
        raise ValueError
    assert [k for k in SMALL_TASKS if spark.conf.get(k, None) is None] == unset
