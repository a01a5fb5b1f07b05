SELECT node_id, label, name, countries, country_codes, jurisdiction, jurisdiction_description, incorporation_date, inactivation_date, struck_off_date, status, address, source_id, valid_until, note, loaded_at FROM graph_nodes
WHERE node_id IS NOT NULL
  AND node_id IN (SELECT node_id FROM graph_nodes GROUP BY node_id HAVING count(*) = 1)
