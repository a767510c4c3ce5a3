-- count_subscribers_and_locations
SELECT (SELECT count(*) FROM subscribers)::BIGINT AS n_subscribers,
       (SELECT count(*) FROM subscriber_locations)::BIGINT AS n_locations
