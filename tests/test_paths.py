"""Paths between name groups, searched from either side, equal a plain search."""

from __future__ import annotations

import random

import pytest
from helpers import adjacency, all_smallest_paths

from knotwork.graph import Graph
from knotwork.operators import traversal as tr


@pytest.mark.parametrize("starts, ends, planned", [(1, 6, 8), (6, 1, 8), (2, 5, 2), (5, 2, 1)])
def test_paths_equal_plain_search_from_either_side(spark, monkeypatch, starts, ends, planned):
    monkeypatch.setattr(tr, "PLANNED_STEPS", planned)
    rng = random.Random(10 * starts + ends)
    ids = list(range(60))
    # A ladder with a few shortcuts has long ways and many equally short ones.
    pairs = [(i, i + 2) for i in range(56)] + [(i, i + 1) for i in range(0, 56, 2)] + [(rng.randrange(56), rng.randrange(56)) for _ in range(4)]
    chosen = rng.sample(ids, starts + ends)
    names = {i: "A" if i in chosen[:starts] else "B" if i in chosen else None for i in ids}
    g = Graph(spark.createDataFrame(list(names.items()), "node_id long, name string"),
              spark.createDataFrame([(*p, "T") for p in pairs], "src long, dst long, rel_type string"))
    found = {(r["start_id"], r["end_id"]): tuple(r["node_ids"])
             for r in tr.shortest_paths(tr.Adjacency.from_graph(g), g.nodes, "A", "B").collect()}
    assert found == all_smallest_paths(adjacency(ids, pairs), chosen[:starts], chosen[starts:])
