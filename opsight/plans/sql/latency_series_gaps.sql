-- Days missing strictly inside each source's exported series.
WITH d AS (SELECT DISTINCT data_source, CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS day FROM latency_export),
d2 AS (SELECT * FROM d WHERE day IS NOT NULL),
span AS (SELECT data_source, min(day) AS lo, max(day) AS hi FROM d2 GROUP BY ALL),
every AS (SELECT data_source, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span)
SELECT e.data_source, e.day FROM every e ANTI JOIN d2 USING (data_source, day)
