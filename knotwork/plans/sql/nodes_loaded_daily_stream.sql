SELECT CAST(loaded_at AS DATE) AS day, label, count(*) AS nodes
FROM graph_nodes GROUP BY 1, 2
