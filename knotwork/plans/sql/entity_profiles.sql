WITH ends AS (
    SELECT src AS node_id, dst AS other_id, rel_type FROM graph_edges
    UNION
    SELECT dst, src, rel_type FROM graph_edges
), behind AS (
    SELECT ends.node_id, o.label, o.node_id AS other_id, o.countries
    FROM ends JOIN graph_nodes o ON o.node_id = other_id
    WHERE (o.label, rel_type) IN (('Officer', 'officer_of'), ('Intermediary', 'intermediary_of'), ('Address', 'registered_address'))
), counted AS (
    SELECT node_id, count(*) FILTER (label = 'Officer') AS officers, count(*) FILTER (label = 'Intermediary') AS intermediaries,
           count(*) FILTER (label = 'Address') AS addresses
    FROM behind GROUP BY node_id
), pieces AS (
    SELECT DISTINCT node_id, unnest(string_split(countries, ';')) AS piece FROM behind WHERE label = 'Officer'
), listed AS (
    SELECT node_id, list(piece ORDER BY piece) AS officer_countries FROM pieces WHERE piece <> '' GROUP BY node_id
), dated AS (
    SELECT node_id, unnest([incorporation_date, inactivation_date]) AS raw, unnest([1, 2]) AS which FROM graph_nodes WHERE label = 'Entity'
), days AS (
    SELECT node_id, which, try_cast(CASE WHEN regexp_full_match(raw, '[0-9]{1,2}-[A-Za-z]{3}-[0-9]{2}') THEN
        (CASE WHEN right(raw, 2)::INT > 20 THEN '19' ELSE '20' END) || right(raw, 2) || '-' ||
        lpad(list_position(['JAN', 'FEB', 'MAR', 'APR', 'MAY', 'JUN', 'JUL', 'AUG', 'SEP', 'OCT', 'NOV', 'DEC'],
                           upper(string_split(raw, '-')[2]))::VARCHAR, 2, '0') || '-' || lpad(string_split(raw, '-')[1], 2, '0')
        END AS DATE) AS day
    FROM dated
), active AS (
    SELECT node_id, max(day) FILTER (which = 2) - max(day) FILTER (which = 1) AS active_days FROM days GROUP BY node_id
)
SELECT n.node_id, name, jurisdiction, coalesce(officers, 0) AS officers, coalesce(intermediaries, 0) AS intermediaries,
       coalesce(addresses, 0) AS addresses, coalesce(officer_countries, []) AS officer_countries, active_days::INT AS active_days
FROM graph_nodes n LEFT JOIN counted USING (node_id) LEFT JOIN listed USING (node_id) LEFT JOIN active USING (node_id)
WHERE label = 'Entity'
