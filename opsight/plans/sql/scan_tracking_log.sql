-- Typed log rows, one per log_id, flagging documents that are JSON objects.
SELECT DISTINCT log_id, created_at, ingested_at,
  coalesce(json_type(CASE WHEN json_valid(info) THEN info END) = 'OBJECT', false) AS info_valid, info
FROM request_log
