-- Sequential ids in pos order.
SELECT pos, row_number() OVER (ORDER BY pos)::BIGINT AS _id FROM cache_entries
