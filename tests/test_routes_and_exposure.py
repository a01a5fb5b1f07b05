"""Fastest routes equal a plain Dijkstra search, ties included; exposures equal an exact solution."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest
from test_chains import network
from knotwork.operators.routes import fastest_routes


def dijkstra(links, start):
    """``{station: (minutes, node_ids)}`` by settling whole routes in order."""
    near = {}
    for a, b, t in links:
        if t is not None and t >= 0:
            near.setdefault(a, []).append((b, t))
            near.setdefault(b, []).append((a, t))
    queue, done = [(0, 1, (start,))], {}
    while queue:
        minutes, size, path = heapq.heappop(queue)
        if path[-1] not in done:
            done[path[-1]] = (minutes, path)
            for b, t in near.get(path[-1], []):
                if b not in done:
                    heapq.heappush(queue, (minutes + t, size + 1, (*path, b)))
    del done[start]
    return done


@pytest.mark.parametrize("seed,band", [(1, None), (2, 3), (3, 1), (4, None)])
def test_routes_equal_dijkstra(spark, seed, band):
    rng = random.Random(seed)
    ids, edges = network(seed)
    # Few different times make many ties; some links have no time or an impossible one, some run in parallel or in loops.
    links = [(a, b, rng.choice([0, 1, 1, 1, 2])) for a, b in edges] + [(a, b, rng.choice([None, -1, 0, 5])) for a, b in rng.sample(edges, 15)]
    links += [(3, 3, 0), (50, 77, 4), (50, 20, 4), (20, 77, 0)]
    starts = [50, rng.choice(ids)]
    found = fastest_routes(spark.createDataFrame(links, "src long, dst long, minutes int"),
                           spark.createDataFrame([(s,) for s in [*starts, 50]], "node_id long"), band).collect()
    assert len(found) == len({(r["start_id"], r["station_id"]) for r in found})
    assert ({(r["start_id"], r["station_id"]): (r["minutes"], tuple(r["node_ids"])) for r in found}
            == {(s, n): way for s in set(starts) for n, way in dijkstra(links, s).items()})


def test_routes_without_links_or_starts(spark):
    none = spark.createDataFrame([], "src long, dst long, minutes int")
    some = spark.createDataFrame([(1, 2, 3)], "src long, dst long, minutes int")
    assert fastest_routes(none, spark.createDataFrame([(1,)], "node_id long")).collect() == []
    assert fastest_routes(some, spark.createDataFrame([], "node_id long")).collect() == []


def exact_exposure(ids, edges, watched, returning=0.15):
    """The walk's long-run shares, by solving its linear equations."""
    at = {n: i for i, n in enumerate(ids)}
    ways = np.zeros((len(ids), len(ids)))
    for a, b in edges:
        if a in at and b in at:
            ways[at[a], at[b]] += 1
            if a != b:
                ways[at[b], at[a]] += 1
    home = np.zeros(len(ids))
    home[[at[n] for n in watched]] = 1 / len(watched)
    degree = ways.sum(1)
    walk = np.array([(1 - returning) * ways[i] / degree[i] + returning * home if degree[i] else home for i in range(len(ids))])
    system = np.vstack([walk.T - np.eye(len(ids)), np.ones(len(ids))])
    share = np.linalg.lstsq(system, np.append(np.zeros(len(ids)), 1), rcond=None)[0]
    return {n: share[at[n]] for n in ids if share[at[n]] > 1e-13}
