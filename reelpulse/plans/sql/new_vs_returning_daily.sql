nr_days AS (SELECT DISTINCT date, uuid FROM readable WHERE uuid <> '' AND date IS NOT NULL),
nr_first AS (SELECT uuid, min(date) AS first_date FROM nr_days GROUP BY uuid),
nr_marked AS (
  SELECT d.date, d.uuid, d.uuid IN (SELECT uuid FROM user_store) AS known, d.date = f.first_date AS first_day
  FROM nr_days d JOIN nr_first f ON d.uuid = f.uuid
)
SELECT date, count(*) AS active, count(*) FILTER (WHERE known) AS known,
  count(*) FILTER (WHERE NOT known AND first_day) AS new_devices,
  count(*) - count(*) FILTER (WHERE known) - count(*) FILTER (WHERE NOT known AND first_day) AS returning
FROM nr_marked GROUP BY date
