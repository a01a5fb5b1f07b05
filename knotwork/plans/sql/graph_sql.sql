SELECT o.node_id AS officer_id, o.name AS officer_name, c.node_id AS connected_id, c.name AS connected_name, e.link
FROM graph_edges e
JOIN graph_nodes o ON o.node_id = e.src
JOIN graph_nodes c ON c.node_id = e.dst
WHERE e.rel_type = 'officer_of' AND starts_with(o.name, 'O''')
