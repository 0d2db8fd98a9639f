SELECT uuid, cid, title, cat, "year" FROM videos v
WHERE NOT EXISTS (SELECT 1 FROM readable r WHERE r.kafkaTopic IN ('click', 'movie_click', 'movie_play')
                  AND r.nameId = v.uuid)
