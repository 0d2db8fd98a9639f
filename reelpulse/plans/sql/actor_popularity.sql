ap_rows AS (
  SELECT uuid, nameId, list_distinct(list_filter(list_transform(string_split(actor, ','), lambda x: trim(x)), lambda x: x <> '')) AS names
  FROM readable WHERE kafkaTopic = 'movie_play' AND actor IS NOT NULL
),
ap_flat AS (SELECT uuid, nameId, unnest(names) AS actor FROM ap_rows)
SELECT actor, count(*) AS plays, count(DISTINCT uuid) FILTER (WHERE uuid <> '') AS devices,
  count(DISTINCT nameId) AS videos
FROM ap_flat GROUP BY actor
