-- One row per log_id with the attributes read from its request document.
WITH logs AS (SELECT DISTINCT log_id, created_at, info FROM request_log),
v AS (SELECT log_id, created_at, CASE WHEN json_valid(info) THEN info END AS doc FROM logs),
p AS (SELECT log_id, created_at, CASE WHEN coalesce(json_type(doc) = 'OBJECT', false) THEN doc END AS info,
             coalesce(json_type(doc) = 'OBJECT', false) AS ok FROM v)
SELECT log_id, created_at, ok AS parsed,
  CASE WHEN ok THEN json_extract_string(info, '$.status') END AS status,
  CASE WHEN ok THEN json_extract_string(info, '$.request.origin.system') END AS system,
  CASE WHEN ok THEN try_cast(json_extract(info, '$.request.subrequests[0].properties.data_sources') AS VARCHAR[]) END AS data_sources,
  CASE WHEN ok THEN try_cast(json_extract(info, '$.request.subrequests[0].fields') AS VARCHAR[]) END AS base_fields,
  CASE WHEN ok THEN try_cast(json_extract(info, '$.data_request.fields') AS VARCHAR[]) END AS request_fields,
  CASE WHEN ok THEN try_cast(json_extract(info, '$.request.comparison.fields') AS VARCHAR[]) END AS comparison_fields,
  CASE WHEN ok THEN try_cast(json_extract(info, '$.metrics_internal.executor_time_elapsed') AS DOUBLE) END AS elapsed_ms
FROM p
