WITH n AS (
    SELECT node_id, label, coalesce(list_contains(string_split(countries, ';'), 'United States'), false) AS is_home
    FROM graph_nodes
), kept AS (
    SELECT e.src, e.dst FROM graph_edges e JOIN n a ON a.node_id = e.src JOIN n b ON b.node_id = e.dst
    WHERE a.is_home OR b.is_home
), ends AS (
    SELECT node_id, count(*) AS edges
    FROM (SELECT src AS node_id FROM kept UNION ALL SELECT dst FROM kept WHERE src <> dst) GROUP BY node_id
)
SELECT n.node_id, n.label, n.is_home, coalesce(ends.edges, 0) AS edges
FROM n LEFT JOIN ends USING (node_id) WHERE n.is_home OR ends.edges IS NOT NULL
