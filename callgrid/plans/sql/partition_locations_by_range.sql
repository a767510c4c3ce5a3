-- partition_locations_by_range
SELECT subscriber_id, location FROM subscriber_locations
