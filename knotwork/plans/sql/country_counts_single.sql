WITH pieces AS (
  SELECT DISTINCT node_id, label, trim(unnest(string_split(countries, ';'))) AS country
  FROM graph_nodes WHERE countries IS NOT NULL
)
SELECT label, country, count(*) AS count FROM pieces
WHERE country <> '' AND country <> 'United States'
GROUP BY label, country
