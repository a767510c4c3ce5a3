-- subscriber_locations_inner
WITH flat AS (
    SELECT subscriber_id, tarif.name AS name, tarif.tarif AS tarif FROM subscribers
)
SELECT f.subscriber_id, f.name, f.tarif, l.location
FROM flat f JOIN subscriber_locations l ON f.subscriber_id = l.subscriber_id
