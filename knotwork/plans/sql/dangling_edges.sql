WITH tagged AS (
  SELECT e.*, (src IS NULL OR src NOT IN (SELECT node_id FROM graph_nodes WHERE node_id IS NOT NULL)) AS s_miss,
              (dst IS NULL OR dst NOT IN (SELECT node_id FROM graph_nodes WHERE node_id IS NOT NULL)) AS d_miss
  FROM graph_edges e
)
SELECT src, dst, rel_type, link, start_date, end_date, source_id, loaded_at,
       CASE WHEN s_miss AND d_miss THEN 'both' WHEN s_miss THEN 'src' ELSE 'dst' END AS missing_end
FROM tagged WHERE s_miss OR d_miss
