WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
)
SELECT e.rel_type, s.label AS src_label, d.label AS dst_label, count(*) AS edges
FROM counted e JOIN graph_nodes s ON s.node_id = e.src JOIN graph_nodes d ON d.node_id = e.dst
GROUP BY e.rel_type, s.label, d.label
