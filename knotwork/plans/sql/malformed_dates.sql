WITH cells AS (
  SELECT node_id, 'incorporation_date' AS column_name, incorporation_date AS raw_value FROM graph_nodes
  UNION ALL SELECT node_id, 'inactivation_date', inactivation_date FROM graph_nodes
  UNION ALL SELECT node_id, 'struck_off_date', struck_off_date FROM graph_nodes
)
SELECT node_id, column_name, raw_value FROM cells
WHERE raw_value IS NOT NULL AND (CASE WHEN regexp_full_match(raw_value, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(raw_value, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(raw_value, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(raw_value, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(raw_value, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(raw_value, '-', 2))), CAST(split_part(raw_value, '-', 1) AS INTEGER)) AS DATE) END) IS NULL
