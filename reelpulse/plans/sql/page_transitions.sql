moves AS (
  SELECT prevPage, page, count(*) AS moves, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices
  FROM decoded WHERE NOT corrupt AND page IS NOT NULL GROUP BY ALL
)
SELECT prevPage, page, moves, devices, moves::DOUBLE / sum(moves) OVER (PARTITION BY prevPage) AS share_of_prev
FROM moves
