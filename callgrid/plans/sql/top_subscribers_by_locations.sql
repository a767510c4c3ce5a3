-- top_subscribers_by_locations
SELECT subscriber_id, count(*)::BIGINT AS n_locations
FROM subscriber_locations WHERE subscriber_id IS NOT NULL
GROUP BY subscriber_id ORDER BY n_locations DESC, subscriber_id LIMIT 10
