WITH ends AS (
    SELECT src AS officer, dst AS entity FROM graph_edges WHERE rel_type = 'officer_of'
    UNION
    SELECT dst, src FROM graph_edges WHERE rel_type = 'officer_of'
), seats AS (
    SELECT officer, entity
    FROM ends
    JOIN graph_nodes o ON o.node_id = officer AND o.label = 'Officer'
    JOIN graph_nodes c ON c.node_id = entity AND c.label = 'Entity'
)
SELECT a.officer AS officer_a, b.officer AS officer_b, count(*) AS shared_entities
FROM seats a JOIN seats b ON a.entity = b.entity AND a.officer < b.officer
GROUP BY ALL
HAVING count(*) >= 3
