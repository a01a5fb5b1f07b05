WITH accepted AS (
  SELECT node_id FROM stop_nodes WHERE node_id IS NOT NULL GROUP BY node_id HAVING count(*) = 1
)
SELECT src, dst, rel_type, line, minutes FROM stop_links
WHERE src IN (SELECT node_id FROM accepted) AND dst IN (SELECT node_id FROM accepted)
