-- Ids of redundant cache entries.
WITH s AS (SELECT pos, source_request.data_source AS ds, list_sort(source_request.fields) AS f,
             coalesce(source_request._id, row_number() OVER (ORDER BY pos)) AS _id FROM cache_entries),
g AS (SELECT *, min(pos) OVER (PARTITION BY ds, f) AS first_pos FROM s)
SELECT pos, _id::BIGINT AS _id, first_pos FROM g WHERE pos <> first_pos
