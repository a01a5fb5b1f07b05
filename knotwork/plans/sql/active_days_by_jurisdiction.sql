WITH active AS (
  SELECT node_id, name, countries, jurisdiction,
         CASE WHEN regexp_full_match(incorporation_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(incorporation_date, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(incorporation_date, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(incorporation_date, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(incorporation_date, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(incorporation_date, '-', 2))), CAST(split_part(incorporation_date, '-', 1) AS INTEGER)) AS DATE) END AS incorporation_date,
         CASE WHEN regexp_full_match(inactivation_date, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') AND list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(inactivation_date, '-', 2))) > 0 THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(inactivation_date, '-', 3) AS INTEGER) > 20 THEN 1900 + CAST(split_part(inactivation_date, '-', 3) AS INTEGER) ELSE 2000 + CAST(split_part(inactivation_date, '-', 3) AS INTEGER) END, list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'], upper(split_part(inactivation_date, '-', 2))), CAST(split_part(inactivation_date, '-', 1) AS INTEGER)) AS DATE) END AS inactivation_date
  FROM graph_nodes WHERE label = 'Entity'
),
active_days AS (
  SELECT *, CAST(inactivation_date - incorporation_date AS INTEGER) AS active_days FROM active
)
SELECT a.jurisdiction, j.description, a.entities, a.with_duration, a.avg_active_days,
       a.min_active_days, a.max_active_days
FROM (
  SELECT jurisdiction, count(*) AS entities, count(active_days) AS with_duration,
         avg(active_days) AS avg_active_days, min(active_days) AS min_active_days,
         max(active_days) AS max_active_days
  FROM active_days GROUP BY jurisdiction
) a LEFT JOIN jurisdictions j ON j.code = a.jurisdiction
