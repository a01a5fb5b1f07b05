SELECT countries AS country, count FROM (
  SELECT countries, count(*) AS count FROM graph_nodes
  WHERE label = 'Entity' AND countries IS NOT NULL AND countries <> 'United States'
  GROUP BY countries
) ORDER BY count DESC, countries ASC
