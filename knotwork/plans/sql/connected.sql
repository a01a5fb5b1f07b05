WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
),
ends AS (
  SELECT src AS node_id, dst AS other_id, rel_type, loaded_at FROM counted
  UNION ALL
  SELECT dst AS node_id, src AS other_id, rel_type, loaded_at FROM counted WHERE src <> dst
)
SELECT o.name AS connected_node, e.rel_type AS connection_type
FROM ends e
JOIN graph_nodes a ON a.node_id = e.node_id AND a.name = 'CORNWALL NOMINEES LIMITED'
JOIN graph_nodes o ON o.node_id = e.other_id
