-- subscriber_profiles
WITH names AS (
    SELECT subscriber_id, nullif(upper(trim(tarif.name, ' ')), '') AS name,
           CASE WHEN tarif.tarif IN (1, 2, 3) THEN tarif.tarif END AS code
    FROM subscribers
),
places AS (
    SELECT subscriber_id, count(DISTINCT nullif(upper(trim(location, ' ')), '')) AS n FROM subscriber_locations GROUP BY 1
)
SELECT n.subscriber_id, CASE WHEN count(DISTINCT name) = 1 THEN min(name) END AS name,
       CASE WHEN count(DISTINCT code) = 1 THEN min(code) END AS tarif_code,
       count(DISTINCT name) > 1 OR count(DISTINCT code) > 1 AS is_contradictory, coalesce(any_value(p.n), 0) AS n_places
FROM names n LEFT JOIN places p USING (subscriber_id) GROUP BY n.subscriber_id
