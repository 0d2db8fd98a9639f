da_first AS (
  SELECT u, arg_min(value, (t, topic, "partition", "offset")) AS value FROM user_activity GROUP BY u
),
da_text AS (
  SELECT u, value ->> '$.eth0Mac' AS eth0Mac, value ->> '$.dpi' AS dpi, value ->> '$.cpuCnt' AS cpuCnt,
    value ->> '$.cpuName' AS cpuName, value ->> '$.touch' AS touch, value ->> '$.largeMem' AS largeMem,
    value ->> '$.limitMem' AS limitMem, value ->> '$.screen' AS screen, value ->> '$.verName' AS verName,
    value ->> '$.bdCpu' AS bdCpu, value ->> '$.deviceName' AS deviceName
  FROM da_first
)
SELECT md5(u) AS id, u AS uuid, coalesce(eth0Mac, 'null') AS eth0Mac,
  coalesce(CASE WHEN regexp_full_match(dpi, '-?[0-9]+') THEN try_cast(dpi AS BIGINT) END, -1) AS dpi,
  coalesce(CASE WHEN regexp_full_match(cpuCnt, '-?[0-9]+') THEN try_cast(cpuCnt AS BIGINT) END, -1) AS cpuCnt,
  coalesce(cpuName, 'null') AS cpuName, coalesce(touch IN ('true', '1'), false) AS touch,
  coalesce(CASE WHEN regexp_full_match(largeMem, '-?[0-9]+') THEN try_cast(largeMem AS BIGINT) END, -1) AS largeMem,
  coalesce(CASE WHEN regexp_full_match(limitMem, '-?[0-9]+') THEN try_cast(limitMem AS BIGINT) END, -1) AS limitMem,
  screen, verName, bdCpu, deviceName
FROM da_text
