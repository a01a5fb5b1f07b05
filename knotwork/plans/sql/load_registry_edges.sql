WITH accepted AS (
  SELECT node_id FROM graph_nodes WHERE node_id IS NOT NULL GROUP BY node_id HAVING count(*) = 1
)
SELECT src, dst, rel_type, link, start_date, end_date, source_id, loaded_at FROM graph_edges
WHERE src IN (SELECT node_id FROM accepted) AND dst IN (SELECT node_id FROM accepted)
