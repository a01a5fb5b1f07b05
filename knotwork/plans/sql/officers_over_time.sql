WITH raw AS (
    SELECT DISTINCT e.node_id AS entity_id, o.node_id AS officer_id, start_date, end_date
    FROM graph_edges r JOIN graph_nodes e ON e.label = 'Entity' AND e.node_id IN (src, dst)
    JOIN graph_nodes o ON o.label = 'Officer' AND o.node_id = CASE WHEN src = e.node_id THEN dst ELSE src END
    WHERE rel_type = 'officer_of'
), sides AS (
    SELECT entity_id, officer_id, row_number() OVER () AS n, unnest([start_date, end_date]) AS raw, unnest([1, 2]) AS which FROM raw
), days AS (
    SELECT *, try_cast(CASE WHEN regexp_full_match(raw, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN
        (CASE WHEN right(raw, 2)::INT > 20 THEN '19' ELSE '20' END) || right(raw, 2) || '-' ||
        lpad(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                           upper(string_split(raw, '-')[2]))::VARCHAR, 2, '0') || '-' || lpad(string_split(raw, '-')[1], 2, '0')
        END AS DATE) AS day
    FROM sides
), served AS (
    SELECT entity_id, officer_id, max(day) FILTER (which = 1) AS first, coalesce(max(day) FILTER (which = 2), DATE '9999-12-30') AS last
    FROM days GROUP BY entity_id, officer_id, n HAVING first <= last
), bounds AS (
    SELECT entity_id, first AS day FROM served UNION SELECT entity_id, last + 1 FROM served
), periods AS (
    SELECT entity_id, day::DATE AS day, lead(day) OVER (PARTITION BY entity_id ORDER BY day)::DATE AS next FROM bounds
), serving AS (
    SELECT entity_id, day, next, list(DISTINCT officer_id ORDER BY officer_id) AS officers
    FROM periods JOIN served USING (entity_id) WHERE first <= day AND last >= day AND next IS NOT NULL GROUP BY ALL
), marked AS (
    SELECT *, coalesce(lag(next) OVER w = day AND lag(officers) OVER w = officers, false) AS goes_on
    FROM serving WINDOW w AS (PARTITION BY entity_id ORDER BY day)
), numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY entity_id ORDER BY day) AS period FROM marked
)
SELECT entity_id, min(day) AS from_date, CASE WHEN max(next) < DATE '9999-12-31' THEN (max(next) - 1)::DATE END AS to_date, any_value(officers) AS officers
FROM numbered GROUP BY entity_id, period
