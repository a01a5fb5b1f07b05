SELECT label, countries AS country, count(*) AS count FROM graph_nodes
WHERE countries IS NOT NULL AND countries <> 'United States'
GROUP BY label, countries
