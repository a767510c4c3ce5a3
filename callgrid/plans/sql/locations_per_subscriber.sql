-- locations_per_subscriber
SELECT subscriber_id, count(*)::BIGINT AS n_locations
FROM subscriber_locations GROUP BY subscriber_id
