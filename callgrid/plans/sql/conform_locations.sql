-- conform_locations
SELECT CAST(subscriber_id AS BIGINT) AS my_id, location AS my_desc FROM subscriber_locations
