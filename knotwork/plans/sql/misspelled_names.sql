WITH names AS (
    SELECT trim(regexp_replace(upper(nfc_normalize(name)), '[\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]+', ' ', 'g')) AS name, count(*) AS nodes
    FROM graph_nodes WHERE name IS NOT NULL GROUP BY 1
), near AS ( -- the distance counts bytes, of which two characters have up to eight
    SELECT a.name AS name_a, b.name AS name_b, a.nodes AS nodes_a, b.nodes AS nodes_b, range(1, greatest(length(a.name), length(b.name)) + 1) AS places
    FROM names a JOIN names b ON a.name < b.name AND length(b.name) BETWEEN length(a.name) - 1 AND length(a.name) + 1
    WHERE a.name <> '' AND damerau_levenshtein(a.name, b.name) <= CASE WHEN strlen(a.name || b.name) = length(a.name || b.name) THEN 1 ELSE 8 END
)
SELECT name_a, name_b, nodes_a, nodes_b FROM near
WHERE len(list_filter(places, lambda i: CASE length(name_a) - length(name_b)
    WHEN 1 THEN left(name_a, i - 1) || substring(name_a, i + 1) = name_b
    WHEN -1 THEN left(name_b, i - 1) || substring(name_b, i + 1) = name_a
    ELSE left(name_a, i - 1) || substring(name_b, i, 1) || substring(name_a, i + 1) = name_b
      OR left(name_a, i - 1) || substring(name_a, i + 1, 1) || substring(name_a, i, 1) || substring(name_a, i + 2) = name_b END)) > 0
