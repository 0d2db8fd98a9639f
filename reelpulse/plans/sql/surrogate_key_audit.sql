audit_rows AS (
  SELECT 'home_store' AS table_name, id, md5(coalesce(date, 'null') || '[@!@]' || coalesce(cid, 'null')) AS expected_id,
    coalesce(contains(date, '[@!@]') OR contains(cid, '[@!@]'), false) AS sep
  FROM home_store
  UNION ALL
  SELECT 'content_store', id, md5(coalesce(date, 'null') || '[@!@]' || coalesce(cid, 'null') || '[@!@]'
      || coalesce(name, 'null') || '[@!@]' || coalesce(nameId, 'null')),
    coalesce(contains(date, '[@!@]') OR contains(cid, '[@!@]') OR contains(name, '[@!@]') OR contains(nameId, '[@!@]'), false)
  FROM content_store
  UNION ALL
  SELECT 'user_store', id, md5(coalesce(uuid, 'null')), coalesce(contains(uuid, '[@!@]'), false) FROM user_store
)
SELECT table_name, id, expected_id,
  CASE WHEN id IS DISTINCT FROM expected_id THEN 'mismatch' ELSE 'separator_in_key' END AS problem
FROM audit_rows WHERE id IS DISTINCT FROM expected_id OR sep
