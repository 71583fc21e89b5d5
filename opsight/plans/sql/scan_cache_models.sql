-- Cache entries with the source request's members as columns.
SELECT pos, cache_duration, refresh_interval, source_request.data_source AS data_source,
  source_request.fields AS fields, source_request._id AS _id
FROM cache_entries
