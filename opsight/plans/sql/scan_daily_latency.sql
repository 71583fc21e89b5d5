-- The exported latency series with day-first dates parsed.
SELECT CAST(try_strptime(day, '%d/%m/%Y') AS DATE) AS day, data_source, avg_query_time_s FROM latency_export
