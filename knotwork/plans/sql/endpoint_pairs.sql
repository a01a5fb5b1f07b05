SELECT s.node_id AS start_id, e.node_id AS end_id
FROM stop_nodes s JOIN stop_nodes e ON s.node_id <> e.node_id
WHERE s.name = 'Market Cross' AND e.name = 'Abbey Halt'
