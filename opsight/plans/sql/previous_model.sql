-- Each entry's signature and that of the entry before it in pos order.
WITH s AS (SELECT pos, to_json(list_concat(list_sort(source_request.fields), [source_request.data_source]))::VARCHAR AS signature FROM cache_entries)
SELECT pos, signature, lag(signature) OVER (ORDER BY pos) AS previous_signature FROM s
