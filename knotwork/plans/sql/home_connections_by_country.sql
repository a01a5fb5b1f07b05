WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
),
tagged AS (
  SELECT s.countries AS a, d.countries AS b FROM counted e
  JOIN graph_nodes s ON s.node_id = e.src JOIN graph_nodes d ON d.node_id = e.dst
  WHERE e.src <> e.dst
)
SELECT CASE WHEN a = 'United States' THEN b ELSE a END AS country, count(*) AS connections
FROM tagged
WHERE (a = 'United States' AND b IS NOT NULL AND b <> 'United States')
   OR (b = 'United States' AND a IS NOT NULL AND a <> 'United States')
GROUP BY 1
