WITH counted AS (
  SELECT e.* FROM graph_edges e
  WHERE e.src IN (SELECT node_id FROM graph_nodes) AND e.dst IN (SELECT node_id FROM graph_nodes)
)
SELECT least(s.countries, d.countries) AS country_a, greatest(s.countries, d.countries) AS country_b,
       count(*) AS connections
FROM counted e JOIN graph_nodes s ON s.node_id = e.src JOIN graph_nodes d ON d.node_id = e.dst
WHERE s.countries IS NOT NULL AND d.countries IS NOT NULL
GROUP BY 1, 2
