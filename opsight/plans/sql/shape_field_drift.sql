-- Each field's share of a source key's requests in the last 28 days and in the 28 days before.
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
  SELECT log_id, date_trunc('day', created_at AT TIME ZONE 'UTC')::DATE AS day,
    CASE WHEN data_sources IS NULL THEN 'null'
         ELSE replace(array_to_string(list_sort(list_transform(data_sources, lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g'))), ', '), '''', '') END AS data_source,
    list_distinct(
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
                       WHEN contains(x, 'campaign_tags:') THEN 'campaign_id' ELSE x END)) AS fields
  FROM shaped),
periods AS (
  SELECT data_source, fields, day > (SELECT max(day) FROM models) - 28 AS later
  FROM models WHERE day > (SELECT max(day) FROM models) - 56),
totals AS (
  SELECT data_source, count(*) FILTER (WHERE NOT later) AS all_before, count(*) FILTER (WHERE later) AS all_after
  FROM periods GROUP BY ALL),
listed AS (SELECT data_source, later, unnest(fields) AS field FROM periods),
per_field AS (
  SELECT data_source, field, count(*) FILTER (WHERE NOT later) AS n_before, count(*) FILTER (WHERE later) AS n_after
  FROM listed GROUP BY ALL)
SELECT data_source, field, n_before / all_before AS share_before, n_after / all_after AS share_after,
  n_after / all_after - n_before / all_before AS change,
  row_number() OVER (PARTITION BY data_source
                     ORDER BY abs(n_after::HUGEINT * all_before - n_before::HUGEINT * all_after) DESC, field) AS rank
FROM per_field JOIN totals USING (data_source)
WHERE all_before > 0 AND all_after > 0
