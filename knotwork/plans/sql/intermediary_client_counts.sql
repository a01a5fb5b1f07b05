WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
),
ends AS (
  SELECT src AS node_id, dst AS other_id, rel_type, loaded_at FROM counted
  UNION ALL
  SELECT dst AS node_id, src AS other_id, rel_type, loaded_at FROM counted WHERE src <> dst
),
served AS (
  SELECT e.node_id, count(DISTINCT e.other_id) AS entities, count(*) AS edge_rows
  FROM ends e JOIN graph_nodes o ON o.node_id = e.other_id AND o.label = 'Entity'
  WHERE e.rel_type = 'intermediary_of'
  GROUP BY e.node_id
)
SELECT n.node_id, n.name, coalesce(s.entities, 0) AS entities, coalesce(s.edge_rows, 0) AS edge_rows
FROM graph_nodes n LEFT JOIN served s ON s.node_id = n.node_id
WHERE n.label = 'Intermediary'
