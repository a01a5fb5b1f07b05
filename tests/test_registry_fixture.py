"""The registry analyses on a hand-built graph with loops, repeats, dangling rows and namesakes."""

from __future__ import annotations

import datetime

import pytest
from fixture_graph import DEGREES, EDGES, NODES, write_tables
from helpers import adjacency, bag, components, rows, smallest_shortest_paths
from pyspark.sql import functions as F

from knotwork.functions import parse_registry_date, strip_home_country
from knotwork.plans import registry_jobs as rj
from knotwork.plans import transit_jobs as tj


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("registry")))


def test_node_degree_counts_bag_loops_once_and_isolated_zero(spark, folder):
    got = {r[0]: r[2] for r in rows(rj.node_degree(spark, folder))}
    assert got == DEGREES
    # Degrees sum to twice the counted rows minus the self-loops.
    counted = [e for e in EDGES if e[1] != 99]
    assert sum(got.values()) == 2 * len(counted) - sum(1 for s, d, _ in counted if s == d)


def test_degree_by_rel_type(spark, folder):
    got = {(r[0], r[1]): r[2] for r in rows(rj.degree_by_rel_type(spark, folder))}
    assert got[(1, "officer_of")] == 3 and got[(1, "similar")] == 1 and got[(1, "intermediary_of")] == 1
    assert (7, "officer_of") not in got and (2, "registered_address") not in got


def test_connected_repeats_parallel_rows_and_names_the_anchor_on_a_loop(spark, folder):
    got = bag(rows(rj.connected(spark, folder, "ALPHA LTD")))
    assert got == bag([("THE HOLDER", "officer_of")] * 3 + [("ALPHA LTD", "similar"), ("AGENT", "intermediary_of")])
    assert rows(rj.connected(spark, folder, "NOBODY")) == []


def test_connected_takes_every_namesake_as_anchor(spark, folder):
    got = bag(rows(rj.connected(spark, folder, "THE HOLDER")))
    assert got == bag([("ALPHA LTD", "officer_of")] * 3 + [("BETA LTD", "officer_of")] * 2
                      + [("AGENT", "connected_to")])


def test_country_counts_keep_opaque_values_and_strip_after_grouping(spark, folder):
    assert rows(rj.country_counts_entity(spark, folder)) == [("United States;Samoa", 1)]
    assert rows(rj.country_counts_intermediary(spark, folder)) == [("Panama", 2)]
    assert rows(rj.country_counts_officer(spark, folder)) == [("Panama", 1), ("Samoa;United States", 1)]


def test_country_counts_single_splits_and_drops_home(spark, folder):
    got = {(r[0], r[1]): r[2] for r in rows(rj.country_counts_single(spark, folder))}
    assert got == {("Entity", "Samoa"): 1, ("Officer", "Samoa"): 1, ("Officer", "Panama"): 1,
                   ("Intermediary", "Panama"): 2, ("Entities", "Panama"): 1}




@pytest.mark.parametrize("raw, expected", [
    ("5-JUN-99", datetime.date(1999, 6, 5)), ("05-jun-99", datetime.date(1999, 6, 5)),
    ("5-Mar-99", datetime.date(1999, 3, 5)), ("1-JAN-21", datetime.date(1921, 1, 1)),
    ("1-JAN-20", datetime.date(2020, 1, 1)), ("29-FEB-00", datetime.date(2000, 2, 29)),
    ("29-FEB-01", None), ("31-FEB-06", None), ("1-Jan-2006", None), ("1-JAN-6", None),
    ("", None), ("unknown", None), (None, None), (" 5-JUN-99", None), ("5-JUN-99\n", None), ("5-JUN-99\r\n", None), ("5-JUNE-99", None),
])
def test_parse_registry_date(spark, raw, expected):
    df = spark.createDataFrame([(raw,)], "raw string")
    assert df.select(parse_registry_date("raw")).first()[0] == expected


def test_strip_home_country_keeps_a_trailing_home(spark):
    df = spark.createDataFrame([("United States;Panama;United States",), ("Panama",), (None,)], "c string")
    assert [r[0] for r in df.select(strip_home_country("c")).collect()] == [
        "Panama;United States", "Panama", None]


def test_time_active_orders_and_nulls(spark, folder):
    assert rows(rj.time_active(spark, folder)) == [
        (1, "ALPHA LTD", "United States", "1999-06-05", "2001-06-05", 731)]
    got = rows(rj.time_active_ascending_keep_nulls(spark, folder))
    assert [r[0] for r in got] == [2, 8, 1]
    assert got[1] == (8, "ALPHA LTD ", None, None, "2020-12-12", None)
    assert rows(rj.time_active_top_ascending(spark, folder)) == [(2, "BETA ", None), (8, "ALPHA", None),
                                                                 (1, "ALPHA", 731)]


def test_malformed_dates_lists_unreadable_present_values(spark, folder):
    got = set(rows(rj.malformed_dates(spark, folder)))
    assert got == {(2, "incorporation_date", "31-FEB-06"), (8, "incorporation_date", "1-Jan-2006")}


def test_top_degree_ranks_whole_nodes_and_labels_limit_ranked_nodes_only(spark, folder):
    top = rj.top_degree(spark, folder)
    assert [r["node_id"] for r in top.collect()][:3] == [1, 3, 2]
    assert top.columns[-1] == "degree" and "loaded_at" in top.columns
    by_label = rows(rj.top_degree_by_label(spark, folder).select("node_id", "degree"))
    assert by_label == [(9, 2)]


def test_top_degree_per_label(spark, folder):
    got = {(r[0], r[1]): (r[2], r[4]) for r in rows(rj.top_degree_per_label(spark, folder))}
    assert got[("Entity", 1)] == (1, 5) and got[("Entity", 2)] == (2, 3) and got[("Entity", 3)] == (8, 0)
    assert got[("Officer", 1)] == (3, 4)


def test_intermediary_client_counts(spark, folder):
    got = {r[0]: (r[2], r[3]) for r in rows(rj.intermediary_client_counts(spark, folder))}
    assert got == {5: (2, 2), 6: (0, 0)}


def test_namesakes(spark, folder):
    assert rows(rj.namesakes(spark, folder)) == [("THE HOLDER", 2, 1)]
    got = rows(rj.namesakes_normalized(spark, folder))
    assert got == [("ALPHA LTD", 2, 2)]


def test_shortest_paths_match_a_plain_search(spark, folder):
    adj = adjacency([n["node_id"] for n in NODES], [(s, d) for s, d, _ in EDGES])
    got = {(r[0], r[1]): (r[2], r[3], r[4]) for r in rows(rj.shortest_path(spark, folder, "THE HOLDER", "AGENT"))}
    want = smallest_shortest_paths(adj, [3, 4], [5])
    assert {k: v[1] for k, v in got.items()} == want == {(3, 5): (3, 1, 5), (4, 5): (4, 5)}
    assert got[(3, 5)] == (2, (3, 1, 5), ("THE HOLDER", "ALPHA LTD", "AGENT"))


def test_shortest_path_between_namesakes_skips_a_node_paired_with_itself(spark, folder):
    got = {(r[0], r[1]): r[3] for r in rows(rj.shortest_path(spark, folder, "THE HOLDER", "THE HOLDER"))}
    assert got == {(3, 4): (3, 2, 4), (4, 3): (4, 2, 3)}


def test_unreachable_or_unknown_names_give_no_rows(spark, folder):
    assert rows(rj.shortest_path(spark, folder, "ALPHA LTD", "GAMMA")) == []
    assert rows(rj.shortest_path(spark, folder, "NOBODY", "GAMMA")) == []
    assert rows(rj.first_path(spark, folder, "NOBODY", "GAMMA")) == []


def test_first_path_keeps_the_fewest_hops(spark, folder):
    got = rows(rj.first_path(spark, folder, "THE HOLDER", "AGENT"))
    assert got == [(4, 5, 1, (4, 5), ("THE HOLDER", "AGENT"))]


def test_hops_from_name(spark, folder):
    got = {(r[0], r[1]): r[2] for r in rows(rj.hops_from_name(spark, folder, "THE HOLDER"))}
    assert got[(3, 4)] == 2 and got[(4, 3)] == 2 and got[(3, 5)] == 2 and got[(4, 1)] == 2
    assert not any(k[1] in (6, 7, 8, 9) for k in got)


def test_components(spark, folder):
    adj = adjacency([n["node_id"] for n in NODES], [(s, d) for s, d, _ in EDGES])
    want = components([n["node_id"] for n in NODES], adj)
    assert dict(rows(rj.registry_components(spark, folder))) == want
    assert rows(rj.largest_components(spark, folder)) == [(1, 5, 9), (6, 2, 2), (7, 1, 0), (8, 1, 0)]


def test_typed_paths_ignore_walks_and_unknown_stations(spark, folder):
    got = {(r[0], r[1]): r[3] for r in rows(tj.shortest_path_shared_stop_names(spark, folder))}
    assert got == {(101, 103): (101, 102, 103), (104, 103): (104, 103)}
    assert set(rows(tj.endpoint_pairs(spark, folder))) == {(101, 103), (101, 105), (104, 103), (104, 105)}


def test_path_graph_merges_namesakes(spark, folder):
    edges = set(rows(tj.path_graph_edges(spark, folder)))
    assert edges == {(101, 103, "Market Cross", "Mill Lane"), (101, 103, "Mill Lane", "Abbey Halt"),
                     (104, 103, "Market Cross", "Abbey Halt")}
    verts = bag(rows(tj.path_graph_vertices(spark, folder)))
    assert verts[(101, 103, "Mill Lane")] == 1 and sum(verts.values()) == 5


def test_stop_components_follow_links_only(spark, folder):
    got = dict(rows(tj.stop_components(spark, folder)))
    assert got == {101: 101, 102: 101, 103: 101, 104: 101, 105: 105, 106: 105}


def test_label_pair_and_parallel_edges(spark, folder):
    pairs = {(r[0], r[1], r[2]): r[3] for r in rows(rj.label_pair_counts(spark, folder))}
    assert pairs[("officer_of", "Entity", "Officer")] == 4 and pairs[("officer_of", "Officer", "Entity")] == 1
    par = set(rows(rj.parallel_edges(spark, folder)))
    assert par == {(1, 3, "officer_of", 3), (6, 9, "intermediary_of", 2)}


def test_heavy_hitters_and_sketches(spark, folder):
    hh = dict(rows(rj.heavy_hitter_nodes(spark, folder, support=0.2)))
    total = sum(DEGREES.values())
    assert {n for n, d in DEGREES.items() if d >= 0.2 * total} <= set(hh)
    assert all(abs(hh[n] - DEGREES[n]) <= 0.1 * total for n in hh)
    names = dict(rows(rj.approx_distinct_names_by_label(spark, folder)))
    assert names == {"Entity": 3.0, "Officer": 1.0, "Intermediary": 2.0, "Address": 0.0, "Entities": 1.0}
