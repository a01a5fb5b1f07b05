WITH parsed AS (
  SELECT node_id, CASE WHEN regexp_full_match(incorporation_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(incorporation_date, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(incorporation_date, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(incorporation_date, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(incorporation_date, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(incorporation_date, '-', 2))), CAST(split_part(incorporation_date, '-', 1) AS INTEGER)) AS DATE) END AS incorporation_date,
         CASE WHEN regexp_full_match(inactivation_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(inactivation_date, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(inactivation_date, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(inactivation_date, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(inactivation_date, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(inactivation_date, '-', 2))), CAST(split_part(inactivation_date, '-', 1) AS INTEGER)) AS DATE) END AS inactivation_date,
         CASE WHEN regexp_full_match(struck_off_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(struck_off_date, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(struck_off_date, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(struck_off_date, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(struck_off_date, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(struck_off_date, '-', 2))), CAST(split_part(struck_off_date, '-', 1) AS INTEGER)) AS DATE) END AS struck_off_date
  FROM graph_nodes WHERE label = 'Entity'
)
SELECT node_id, incorporation_date, inactivation_date, struck_off_date,
       CAST(inactivation_date - incorporation_date AS INTEGER) AS active_days
FROM parsed
