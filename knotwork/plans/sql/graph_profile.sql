SELECT 'node_rows' AS metric, count(*) AS value FROM graph_nodes
UNION ALL SELECT 'distinct_node_ids', count(DISTINCT node_id) FROM graph_nodes
UNION ALL SELECT 'nodes_without_name', count(*) FILTER (WHERE name IS NULL) FROM graph_nodes
UNION ALL SELECT 'edge_rows', count(*) FROM graph_edges
UNION ALL SELECT 'repeated_edge_rows', (SELECT count(*) FROM graph_edges) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, rel_type, link, start_date, end_date, source_id, loaded_at FROM graph_edges))
UNION ALL SELECT 'self_loop_rows', count(*) FILTER (WHERE src = dst) FROM graph_edges
UNION ALL SELECT 'dangling_edge_rows', count(*) FROM graph_edges
  WHERE src IS NULL OR dst IS NULL OR src NOT IN (SELECT node_id FROM graph_nodes WHERE node_id IS NOT NULL)
     OR dst NOT IN (SELECT node_id FROM graph_nodes WHERE node_id IS NOT NULL)
UNION ALL SELECT 'stop_rows', count(*) FROM stop_nodes
UNION ALL SELECT 'link_rows', count(*) FROM stop_links
UNION ALL SELECT 'dangling_link_rows', count(*) FROM stop_links
  WHERE src IS NULL OR dst IS NULL OR src NOT IN (SELECT node_id FROM stop_nodes WHERE node_id IS NOT NULL)
     OR dst NOT IN (SELECT node_id FROM stop_nodes WHERE node_id IS NOT NULL)
