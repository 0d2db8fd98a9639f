dc_pairs AS (
  SELECT s.id, s.activeDates AS stored, b.activeDates AS incoming, ',' || b.activeDates AS inc2
  FROM user_store s JOIN user_batch b ON s.uuid = b.uuid
)
SELECT id, stored, incoming,
  CASE WHEN stored IS NULL OR stored = '' OR inc2 IS NULL OR inc2 = '' THEN NULL
       ELSE nullif(array_to_string(list_sort(list_distinct(list_filter(
         string_split(stored, ',') || string_split(inc2, ','), lambda x: x <> ''))), ','), '') END AS merged
FROM dc_pairs
