-- Cache entries unchanged plus recommended models appended after the last position.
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
hot AS (SELECT * FROM stats WHERE total_queries > 50 AND total_queries_over_20s > 5),
models AS (
  SELECT data_sources, base, extra, total_time_elapsed_s,
    CASE WHEN data_sources IS NULL THEN 'null'
         ELSE replace(array_to_string(list_sort(list_transform(data_sources, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))), ', '), '''', '') END AS data_source,
    list_sort(list_distinct(list_concat(
      list_transform(
        list_filter(
          list_transform(
            flatten(list_transform(
              coalesce(CASE WHEN base IS NULL THEN NULL
                            ELSE list_filter(list_concat(base, flatten(extra)), lambda x: x IS NOT NULL) END, []),
              lambda t: string_split(translate(t, '"[]', ''), ','))),
            lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')),
          lambda x: x IS NOT NULL AND x <> '' AND x <> 'null'),
        lambda x: CASE WHEN contains(x, 'adgroup_tags:') THEN 'adgroup_id'
                       WHEN contains(x, 'ad_tags:') THEN 'ad_id'
                       WHEN contains(x, 'campaign_tags:') THEN 'campaign_id' ELSE x END),
      ['date', 'account_id']))) AS fields
  FROM hot),
cache AS (SELECT pos, source_request.data_source AS data_source, list_sort(source_request.fields) AS fields,
                 coalesce(source_request.fields, []) AS raw_fields FROM cache_entries),
tax AS (SELECT slug, bool_or(field_type = 'dimension') AS is_dim, bool_or(field_type = 'metric') AS is_met
        FROM field_taxonomy GROUP BY slug),
uncached AS (SELECT * FROM models m WHERE NOT EXISTS
  (SELECT 1 FROM cache c WHERE c.data_source = m.data_source AND c.fields = m.fields)),
recs AS (SELECT DISTINCT data_source, fields FROM uncached),
dm AS (SELECT DISTINCT data_source, fields FROM models),
prof AS (
  SELECT d.data_source, d.fields,
    coalesce(list_sort(list_distinct(list(u.f) FILTER (WHERE t.slug IS NULL AND u.f IS NOT NULL))), []) AS unknown_fields
  FROM dm d
  LEFT JOIN (SELECT data_source, fields, unnest(fields) AS f FROM dm) u USING (data_source, fields)
  LEFT JOIN tax t ON t.slug = u.f
  GROUP BY d.data_source, d.fields)
SELECT pos, source_request.data_source AS data_source, source_request.fields AS fields, false AS is_new FROM cache_entries
UNION ALL
SELECT (SELECT coalesce(max(pos), -1) FROM cache_entries) + row_number() OVER (ORDER BY data_source, fields),
  data_source, fields, true FROM recs
