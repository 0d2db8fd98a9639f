vip_days AS (
  SELECT date, pkg, count(DISTINCT uuid) AS devices, count(DISTINCT uuid) FILTER (WHERE isVip) AS vip
  FROM readable WHERE uuid <> '' GROUP BY ALL
)
SELECT date, pkg, devices, vip, vip::DOUBLE / devices AS share FROM vip_days
