-- location_partition_notes
SELECT subscriber_id, upper(location) AS location_upper FROM subscriber_locations
