-- locations_without_subscriber
SELECT subscriber_id, location FROM subscriber_locations l
WHERE NOT EXISTS (SELECT 1 FROM subscribers s WHERE s.subscriber_id = l.subscriber_id)
