-- Identity of each cache entry: source and sorted fields, and their JSON signature.
SELECT pos, source_request.data_source AS data_source, list_sort(source_request.fields) AS fields,
  to_json(list_concat(list_sort(source_request.fields), [source_request.data_source]))::VARCHAR AS signature
FROM cache_entries
