WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
),
ends AS (
  SELECT src AS node_id, dst AS other_id, rel_type, loaded_at FROM counted
  UNION ALL
  SELECT dst AS node_id, src AS other_id, rel_type, loaded_at FROM counted WHERE src <> dst
),
node_deg AS (
  SELECT n.*, CAST(coalesce(d.degree, 0) AS BIGINT) AS degree
  FROM graph_nodes n LEFT JOIN (SELECT node_id, count(*) AS degree FROM ends GROUP BY node_id) d
  ON n.node_id = d.node_id
)
SELECT label, degree, count(*) AS nodes FROM node_deg GROUP BY label, degree
