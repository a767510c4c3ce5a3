-- tarif_join_notes
WITH flat AS (
    SELECT subscriber_id, tarif.name AS name, tarif.tarif AS tarif FROM subscribers
)
SELECT subscriber_id, name, tarif FROM flat f
WHERE NOT EXISTS (SELECT 1 FROM subscriber_locations l WHERE l.subscriber_id = f.subscriber_id)
