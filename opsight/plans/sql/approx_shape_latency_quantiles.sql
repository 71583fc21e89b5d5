-- Nearest-rank median, 95th and 99th percentile of elapsed ms per shape with more than 50 requests.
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
shaped AS (
  SELECT log_id, created_at, data_sources,
    list_filter(base_fields, lambda x: x IS NOT NULL) AS base,
    CASE WHEN base_fields IS NULL THEN NULL ELSE
      list_filter([request_fields, list_filter(comparison_fields, lambda x: x IS NOT NULL)], lambda x: x IS NOT NULL) END AS extra,
    elapsed_ms
  FROM s),
stats AS (
  SELECT data_sources, base, extra,
    sum(elapsed_ms) / 1000 AS total_time_elapsed_s,
    count(*)::BIGINT AS total_queries,
    count(*) FILTER (WHERE elapsed_ms > 20000)::BIGINT AS total_queries_over_20s,
    sum(elapsed_ms) / 1000 / count(*) AS avg_query_time_s,
    max(elapsed_ms) / 1000 AS max_query_time_s,
    min(elapsed_ms) / 1000 AS min_query_time_s
  FROM shaped GROUP BY ALL),
ranked AS (SELECT data_sources, base, extra, elapsed_ms,
             row_number() OVER (PARTITION BY data_sources, base, extra ORDER BY elapsed_ms) AS k,
             count(elapsed_ms) OVER (PARTITION BY data_sources, base, extra) AS n
           FROM shaped WHERE elapsed_ms IS NOT NULL),
wanted AS (SELECT st.data_sources, st.base, st.extra FROM stats st WHERE st.total_queries > 50)
SELECT r.data_sources, r.base, r.extra, max(r.n)::BIGINT AS n,
  max(r.elapsed_ms) FILTER (WHERE r.k = greatest(1, least(r.n, round(0.5 * r.n)))) AS p50_ms,
  max(r.elapsed_ms) FILTER (WHERE r.k = greatest(1, least(r.n, round(0.95 * r.n)))) AS p95_ms,
  max(r.elapsed_ms) FILTER (WHERE r.k = greatest(1, least(r.n, round(0.99 * r.n)))) AS p99_ms
FROM ranked r SEMI JOIN wanted w
  ON r.data_sources IS NOT DISTINCT FROM w.data_sources AND r.base IS NOT DISTINCT FROM w.base
 AND r.extra IS NOT DISTINCT FROM w.extra
GROUP BY r.data_sources, r.base, r.extra
