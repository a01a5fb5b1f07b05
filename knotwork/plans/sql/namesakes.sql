SELECT name, count(*) AS nodes, count(DISTINCT label) AS labels
FROM graph_nodes WHERE name IS NOT NULL
GROUP BY name HAVING count(*) >= 2
