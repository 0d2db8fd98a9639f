SELECT date, cid, kafkaTopic, count(*) AS events, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
FROM readable WHERE pkg = 'tv.app' GROUP BY ALL
