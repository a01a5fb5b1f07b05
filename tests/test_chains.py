"""Contracted searches find the same paths as a plain search, with ties, parallel chains, loops and rings."""

from __future__ import annotations

import random

import pytest
from helpers import adjacency, smallest_shortest_paths

from knotwork.graph import Graph
from knotwork.operators import routes
from knotwork.operators.chains import timed_chains, without_dead_ends
from knotwork.operators.routes import chain_paths


def network(seed: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Chains of stations between a few junctions, a ring apart from them, and a dead end. Made up for the test."""
    rng = random.Random(seed)
    junctions, edges, free = [50, 3, 77, 20], [], iter(rng.sample([i for i in range(200) if i not in (50, 3, 77, 20)], 150))
    for _ in range(9):
        a, b = rng.choice(junctions), rng.choice(junctions)
        way = [a, *(next(free) for _ in range(rng.choice([0, 1, 2, 2, 6, 13]))), b]
        edges += list(zip(way, way[1:]))
    ring = [next(free) for _ in range(5)]
    edges += list(zip(ring, ring[1:] + ring[:1])) + [(3, next(free))]
    return sorted({n for e in edges for n in e}), edges


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chain_paths_equal_plain_search(spark, seed):
    ids, edges = network(seed)
    rng = random.Random(seed)
    names = {n: rng.choice(["from", "to", None, None, None, None, "other"]) for n in ids}
    g = Graph(spark.createDataFrame(list(names.items()), "node_id long, name string"),
              spark.createDataFrame([(*e, "LINK") for e in edges], "src long, dst long, rel_type string"))
    starts, ends = ([n for n in ids if names[n] == name] for name in ("from", "to"))
    found = {(r["start_id"], r["end_id"]): tuple(r["node_ids"]) for r in chain_paths(g.adjacency(), g.nodes, "from", "to").collect()}
    assert found == smallest_shortest_paths(adjacency(ids, edges), starts, ends)


def test_a_long_chain_is_one_link(spark):
    line = [(i, i + 1) for i in range(300)]
    pairs = spark.createDataFrame([(a, b, 2) for x, y in line for a, b in ((x, y), (y, x))], "src long, dst long, minutes long")
    links = timed_chains(pairs, spark.createDataFrame([], "node_id long")).collect()
    assert ({(r["from_id"], r["first_id"], r["to_id"], r["steps"], r["minutes"], len(r["inner"])) for r in links}
            == {(0, 1, 300, 300, 600, 299), (300, 299, 0, 300, 600, 299)})
    assert all([s["minutes"] for s in r["inner"]] == list(range(2, 600, 2)) for r in links)


def test_branches_that_lead_nowhere_are_left_out(spark):
    line, branch, twig = [(i, i + 1) for i in range(20)], [(5, 30), (30, 31), (31, 32)], [(31, 40), (40, 41)]
    pairs = spark.createDataFrame([p for a, b in line + branch + twig for p in ((a, b), (b, a))], "src long, dst long")
    kept = spark.createDataFrame([(2,), (15,)], "node_id long")
    assert ({tuple(r) for r in without_dead_ends(pairs, kept).collect()}
            == {p for a, b in line if 2 <= a < 15 for p in ((a, b), (b, a))})


def test_many_starts_are_searched_past_landmarks(spark, monkeypatch):
    """Lines between three busy junctions, with links between neighbouring lines. Made up for the test."""
    rng, hubs, free = random.Random(4), [900, 5, 400], iter([i for i in random.Random(5).sample(range(1000), 900) if i not in (900, 5, 400)])
    lines = [[rng.choice(hubs), *(next(free) for _ in range(7)), rng.choice(hubs)] for _ in range(40)]
    edges = [e for way in lines for e in zip(way, way[1:])] + [(a[3], b[5]) for a, b in zip(lines, lines[1:])]
    edges += [(2001, 2002), (2002, 2003), (2002, 2004)]  # apart from all landmarks
    ids = sorted({n for e in edges for n in e})
    names = {n: rng.choice(["from", "to"] + 14 * [None]) for n in ids} | {900: "from", 5: "to", 2001: "from", 2003: "to", 2004: "to"}
    starts, ends = ([n for n in ids if names[n] == name] for name in ("from", "to"))
    stored, settle = [], routes.settle_in_bands

    def counted(*args, **kwargs):
        stored.append((found := settle(*args, **kwargs)).count())
        return found

    monkeypatch.setattr(routes, "LANDMARKS", 3)
    monkeypatch.setattr(routes, "settle_in_bands", counted)
    g = Graph(spark.createDataFrame(list(names.items()), "node_id long, name string"),
              spark.createDataFrame([(*e, "LINK") for e in edges], "src long, dst long, rel_type string"))
    rows = chain_paths(g.adjacency(), g.nodes, "from", "to").collect()
    assert {(r["start_id"], r["end_id"]): tuple(r["node_ids"]) for r in rows} == smallest_shortest_paths(adjacency(ids, edges), starts, ends)
    assert all(r["node_names"] == [names[n] for n in r["node_ids"]] and r["hops"] == len(r["node_ids"]) - 1 for r in rows)
    junctions = len(lines) * 2
    assert len(starts) > 15 and sum(stored) < len(starts) * junctions / 2
