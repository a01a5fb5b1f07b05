"""Profiles of hand-worked companies, and officers who share companies with a hub among these."""

from __future__ import annotations

import itertools
import random
from collections import Counter

from fixture_graph import edges_frame, nodes_frame
from helpers import rows

from knotwork.graph import Graph
from knotwork.operators import profiles


def test_profiles_of_hand_worked_companies(spark):
    found = {r[0]: tuple(r)[3:] for r in profiles.entity_profiles(Graph(nodes_frame(spark), edges_frame(spark))).collect()}
    assert found == {
        1: (1, 1, 0, ["Samoa", "United States"], 731),
        2: (2, 1, 0, ["Panama", "Samoa", "United States"], None),
        8: (0, 0, 0, [], None),  # no relationship at all, and a date with a four-digit year
    }


def test_shared_companies_equal_pairing_all_officers(spark):
    rng, edges = random.Random(4), [(o, 1000, "officer_of") for o in range(120)]  # company 1000 has every officer
    for officer in range(120):
        edges += [(1000 + rng.randint(1, 25), officer, "officer_of") for _ in range(rng.choice([0, 1, 2, 3, 8]))]
    edges += [(officer, 999, "officer_of") for officer in range(5)] + edges[:30]
    nodes = spark.createDataFrame([(i, "Officer") for i in range(120)] + [(i, "Entity") for i in range(1000, 1026)], "node_id long, label string")
    g = Graph(nodes, spark.createDataFrame(edges, "src long, dst long, rel_type string"))
    held = {e: {min(s, d) for s, d, _ in edges if e in (s, d)} for e in range(1000, 1026)}
    plain = Counter(pair for officers in held.values() for pair in itertools.combinations(sorted(officers), 2))
    assert sorted(rows(profiles.shared_entities(g))) == sorted((*p, n) for p, n in plain.items() if n >= 3)
