profile_fields AS (
  SELECT field, json_extract(obj, '$."' || field || '"') AS j
  FROM (SELECT obj, unnest(json_keys(obj)) AS field FROM log_obj WHERE obj IS NOT NULL)
),
profile_typed AS (
  SELECT field, json_type(j) AS jt, json_extract_string(j, '$') AS t,
    CASE WHEN field IN ('anylstVer', 'cpuCnt', 'dpi', 'duration', 'largeMem', 'limitMem', 'osVersion', 'playPerc',
                        'pluginVercode', 'rectime', 'shop', 'specId', 'userStatus', 'year') THEN 'bigint'
         WHEN field IN ('isVip', 'touch', 'vip') THEN 'boolean' ELSE 'string' END AS declared_type
  FROM profile_fields
)
SELECT field, declared_type, count(*) AS present,
  count(*) FILTER (WHERE jt = 'NULL') AS json_null,
  count(*) FILTER (WHERE jt = 'VARCHAR' AND t = '') AS empty,
  count(*) FILTER (WHERE jt <> 'NULL' AND (
    (declared_type = 'bigint' AND NOT coalesce(regexp_full_match(t, '-?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL, false))
    OR (declared_type = 'boolean' AND t NOT IN ('true', 'false', '1', '0')))) AS unreadable
FROM profile_typed GROUP BY ALL
