"""Random small multigraphs: paths and components equal those of a plain Python search."""

from __future__ import annotations

from helpers import adjacency, all_smallest_paths, components
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from knotwork.graph import Graph
from knotwork.operators import components as comp
from knotwork.operators import traversal as tr

graphs = st.tuples(
    st.lists(st.sampled_from(["A", "B", "C"]), min_size=2, max_size=8),
    st.lists(st.tuples(st.integers(0, 8), st.integers(0, 8)), max_size=14),
)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(graphs)
def test_shortest_paths_and_components(spark, graph):
    labels, pairs = graph
    nodes = spark.createDataFrame([(i, n) for i, n in enumerate(labels)], "node_id bigint, name string")
    # Ends above the last node id stand for relationships to unknown nodes.
    edges = spark.createDataFrame([(s, d, "T") for s, d in pairs] or [(0, 0, "T")],
                                  "src bigint, dst bigint, rel_type string")
    edge_pairs = [(s, d) for s, d in pairs] or [(0, 0)]
    g = Graph(nodes, edges)
    ids = list(range(len(labels)))
    adj = adjacency(ids, edge_pairs)
    starts = [i for i, n in enumerate(labels) if n == "A"]
    ends = [i for i, n in enumerate(labels) if n == "B"]
    got = {(r.start_id, r.end_id): tuple(r.node_ids)
           for r in tr.shortest_paths(tr.Adjacency.from_graph(g), nodes, "A", "B").collect()}
    assert got == all_smallest_paths(adj, starts, ends)
    got_c = {r.node_id: r.component_id
             for r in comp.connected_components(nodes, g.counted_edges().select("src", "dst")).collect()}
    assert got_c == components(ids, adj)
