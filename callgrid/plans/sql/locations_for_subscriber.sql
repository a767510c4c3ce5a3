-- locations_for_subscriber
SELECT subscriber_id, location FROM subscriber_locations WHERE subscriber_id = 6999999000002
