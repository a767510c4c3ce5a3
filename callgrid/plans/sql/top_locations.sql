-- top_locations
SELECT location, count(*)::BIGINT AS n_rows
FROM subscriber_locations WHERE location IS NOT NULL
GROUP BY location ORDER BY n_rows DESC, location COLLATE "C" LIMIT 10
