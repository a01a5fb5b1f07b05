WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
)
SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b, rel_type, count(*) AS edges
FROM counted GROUP BY 1, 2, 3 HAVING count(*) >= 2
