WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
),
ends AS (
  SELECT src AS node_id, dst AS other_id, rel_type, loaded_at FROM counted
  UNION ALL
  SELECT dst AS node_id, src AS other_id, rel_type, loaded_at FROM counted WHERE src <> dst
)
SELECT e.node_id AS watched_id, w.name AS watched_name, e.other_id, e.rel_type, e.loaded_at
FROM ends e JOIN graph_nodes w ON w.node_id = e.node_id
WHERE w.name IN ('CORNWALL NOMINEES LIMITED', 'ASTERION DIRECTORS INC.', 'BRAMBLE SECRETARIES LTD.',
                 'KESTREL NOMINEE SHAREHOLDERS S.A.', 'TALLIS CORPORATE DIRECTORS LTD.')
