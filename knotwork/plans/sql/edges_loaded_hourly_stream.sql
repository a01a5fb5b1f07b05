SELECT date_trunc('hour', loaded_at) AS window_start, rel_type, count(*) AS edges
FROM graph_edges GROUP BY 1, 2
