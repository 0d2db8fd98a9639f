-- Plays running at every moment at which one begins, found by comparing all pairs.
pc_days AS (
  SELECT unnest(generate_series(min(ts)::DATE, max(ts)::DATE, INTERVAL 1 DAY))::DATE AS day FROM event_log
),
pc_spans AS (SELECT day, epoch_ms(day::TIMESTAMP)::HUGEINT AS low, epoch_ms(day::TIMESTAMP)::HUGEINT + 86400000 AS high FROM pc_days),
pc_plays AS (
  SELECT DISTINCT topic, "partition", "offset", rectime::HUGEINT - 1000 * duration::HUGEINT AS s, rectime::HUGEINT AS e
  FROM decoded WHERE NOT corrupt AND kafkaTopic = 'movie_play' AND rectime IS NOT NULL AND duration > 0
),
pc_moments AS (
  SELECT day, low AS ms FROM pc_spans UNION SELECT day, s FROM pc_spans JOIN pc_plays ON s >= low AND s < high
),
pc_running AS (
  SELECT m.day, m.ms, count(p.s) AS plays FROM pc_moments m LEFT JOIN pc_plays p ON p.s <= m.ms AND p.e > m.ms
  GROUP BY m.day, m.ms
),
pc_top AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY plays DESC, ms) AS rn FROM pc_running),
pc_busy AS (
  SELECT d.day, coalesce(sum(least(p.e, d.high) - greatest(p.s, d.low)), 0)::DOUBLE / 86400000 AS average
  FROM pc_spans d LEFT JOIN pc_plays p ON p.s < d.high AND p.e > d.low GROUP BY d.day
)
SELECT t.day, t.plays AS peak, make_timestamp((t.ms * 1000)::BIGINT) AS peak_at, b.average
FROM pc_top t JOIN pc_busy b ON t.day = b.day WHERE t.rn = 1
