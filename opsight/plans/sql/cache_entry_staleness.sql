-- Requests a day of each cache entry's exact model over the last 28 days, against its refreshes a day.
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
models AS (
  SELECT date_trunc('day', created_at AT TIME ZONE 'UTC')::DATE AS day,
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
  FROM shaped),
per_model AS (
  SELECT data_source, fields, count(*) AS n, count(DISTINCT day) AS used_days
  FROM models WHERE day > (SELECT max(day) FROM models) - 28 GROUP BY ALL),
used AS (
  SELECT c.pos, c.cache_duration, c.refresh_interval, coalesce(p.n, 0) AS n, coalesce(p.used_days, 0) AS used_days,
    CASE WHEN c.refresh_interval > 0 THEN 86400 / c.refresh_interval::DOUBLE END AS refreshes
  FROM cache_entries c LEFT JOIN per_model p
    ON p.data_source = c.source_request.data_source AND p.fields = list_sort(c.source_request.fields))
SELECT pos, cache_duration, refresh_interval, n::BIGINT AS n_requests, used_days::BIGINT AS days_requested,
  n / 28.0::DOUBLE AS requests_per_day, refreshes AS refreshes_per_day, n / 28.0::DOUBLE / refreshes AS requests_per_refresh
FROM used
