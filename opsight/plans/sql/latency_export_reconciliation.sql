-- Exported daily latency next to latency computed from the request log.
WITH s AS (WITH logs AS (SELECT DISTINCT log_id, created_at, info FROM request_log),
v AS (SELECT log_id, created_at, CASE WHEN json_valid(info) THEN info END AS doc FROM logs),
p AS (SELECT log_id, created_at, CASE WHEN coalesce(json_type(doc) = 'OBJECT', false) THEN doc END AS info,
             coalesce(json_type(doc) = 'OBJECT', false) AS ok FROM v)
SELECT log_id, created_at,
  try_cast(json_extract(info, '$.request.subrequests[0].properties.data_sources') AS VARCHAR[]) AS data_sources,
  try_cast(json_extract(info, '$.request.subrequests[0].fields') AS VARCHAR[]) AS base_fields,
  try_cast(json_extract(info, '$.data_request.fields') AS VARCHAR[]) AS request_fields,
  try_cast(json_extract(info, '$.request.comparison.fields') AS VARCHAR[]) AS comparison_fields,
  try_cast(json_extract(info, '$.metrics_internal.executor_time_elapsed') AS DOUBLE) AS elapsed_ms
FROM p
WHERE ok AND json_extract_string(info, '$.status') = 'successful'
  AND json_extract_string(info, '$.request.origin.system') = 'production_data'
  AND created_at > TIMESTAMPTZ '2020-01-01 00:00:00+00'),
computed AS (SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS day, CASE WHEN data_sources IS NULL THEN 'null' ELSE replace(array_to_string(list_sort(list_transform(data_sources, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))), ', '), '''', '') END AS data_source,
  count(*)::BIGINT AS total_queries, sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s
FROM s GROUP BY ALL),
exported AS (SELECT CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS day, data_source, avg_query_time_s FROM latency_export)
SELECT e.day, e.data_source, e.avg_query_time_s AS exported_s, c.avg_query_time_s AS computed_s,
  c.avg_query_time_s - e.avg_query_time_s AS diff_s
FROM exported e LEFT JOIN computed c ON c.day = e.day AND c.data_source = e.data_source
WHERE e.day IS NOT NULL
