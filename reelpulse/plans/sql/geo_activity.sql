SELECT country, region, city, count(*) AS events, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
FROM decoded WHERE NOT corrupt GROUP BY ALL
