SELECT bdModel, count(*) AS events, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices,
  (count(DISTINCT uuid) FILTER (WHERE uuid <> ''))::DOUBLE
    / (SELECT count(DISTINCT uuid) FROM decoded WHERE NOT corrupt AND uuid <> '') AS share_of_devices
FROM decoded WHERE NOT corrupt GROUP BY bdModel
