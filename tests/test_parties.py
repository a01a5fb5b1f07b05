"""Merged parties and busiest days against plain Python, bound query values, and restartable jobs."""

from __future__ import annotations

import datetime
import random

import pytest
from fixture_graph import edges_frame, write_tables
from helpers import adjacency, rows

from knotwork.graph import Graph
from knotwork.operators import parties
from knotwork.plans import stream_jobs


def test_peak_appointments_equal_counting_every_day(spark):
    rng, epoch = random.Random(5), datetime.date(1999, 12, 20)
    day = lambda n: (epoch + datetime.timedelta(n)).strftime("%d-%b-%y").upper()
    nodes = [(i, "Officer" if i < 4 else "Entity") for i in range(10)]
    edges, served = [], {}
    for _ in range(60):
        a, b, start, length = rng.randrange(4), rng.randrange(4, 11), rng.randrange(40), rng.randrange(-2, 12)
        end = rng.choice([day(start + length)] * 4 + [None, "unknown"])
        edges.append((*rng.choice([(a, b), (b, a)]), "officer_of", rng.choice([day(start)] * 9 + ["31-FEB-01"]), end))
        last = start + length if end and end != "unknown" else 80
        if b < 10 and not edges[-1][3].startswith("31-FEB"):
            for d in range(start, last + 1):
                served.setdefault((a, d), set()).add(b)
    expected = {}
    for (officer, d), entities in sorted(served.items()):
        if len(entities) > expected.get(officer, (0, 0))[0]:
            expected[officer] = len(entities), epoch + datetime.timedelta(d)
    g = Graph(spark.createDataFrame(nodes, "node_id long, label string"),
              spark.createDataFrame(edges, "src long, dst long, rel_type string, start_date string, end_date string"))
    assert {r[0]: (r[1], r[2]) for r in parties.peak_appointments(g).collect()} == expected


def test_query_values_are_bound_and_only_selects_run(spark):
    g = Graph(spark.createDataFrame([(1, "O'Hara; DROP")], "node_id long, name string"), edges_frame(spark))
    assert g.sql("SELECT node_id FROM nodes WHERE name = :n", n="O'Hara; DROP").collect()[0][0] == 1
    assert g.sql("WITH e AS (SELECT * FROM edges) SELECT count(*) FROM e").first()[0] == edges_frame(spark).count()
    with pytest.raises(Exception, match="PARSE"):
        g.sql("CREATE TABLE t (a INT)")
    assert not [t for t in spark.catalog.listTables() if t.name.startswith(("nodes_", "edges_"))]


def test_registered_stream_job_resumes(spark, tmp_path):
    data, job = str(tmp_path / "data"), str(tmp_path / "job")
    write_tables(spark, data)
    first = sorted(rows(stream_jobs.degree_stream_restartable(spark, data, job)))
    edges_frame(spark).coalesce(1).write.parquet(f"{data}/graph_edges_more.parquet")
    second = sorted(rows(stream_jobs.degree_stream_restartable(spark, data, job)))
    assert second == [(node, 2 * degree) for node, degree in first]
    assert len(list((tmp_path / "job" / "tables" / "degree_increments").glob("batch_id=*"))) == 3
