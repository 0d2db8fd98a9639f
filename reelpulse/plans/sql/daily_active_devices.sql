SELECT date, pkg, count(*) AS events, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices,
  count(DISTINCT uuid) FILTER (WHERE isVip) AS vip_devices
FROM readable GROUP BY ALL
