SELECT rel_type, link, count(*) AS edges FROM graph_edges GROUP BY rel_type, link
