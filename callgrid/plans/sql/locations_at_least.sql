-- locations_at_least
SELECT subscriber_id, location FROM subscriber_locations WHERE subscriber_id >= 7000500000000
