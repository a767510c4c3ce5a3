-- partition_locations_by_hash
SELECT subscriber_id, location FROM subscriber_locations
