-- Distinct fields of each entry that the previous entry (by pos) lacks, sorted.
WITH s AS (SELECT pos, coalesce(source_request.fields, []) AS f, lag(coalesce(source_request.fields, [])) OVER (ORDER BY pos) AS prev FROM cache_entries)
SELECT pos, list_sort(list_distinct(list_filter(f, lambda x: NOT list_contains(coalesce(prev, []), x)))) AS added_fields FROM s
