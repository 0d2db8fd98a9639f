va_rows AS (SELECT * FROM readable WHERE uuid <> '' AND pkg = 'tv.app'),
va_day AS (SELECT date, count(DISTINCT uuid) AS n FROM va_rows GROUP BY date)
SELECT v.date, v.verCode, count(DISTINCT v.uuid) AS devices, count(DISTINCT v.uuid)::DOUBLE / any_value(d.n) AS share
FROM va_rows v JOIN va_day d ON v.date = d.date GROUP BY v.date, v.verCode
