-- locations_per_tarif
SELECT s.tarif.tarif AS tarif_code, CASE s.tarif.tarif WHEN 1 THEN 'AG' WHEN 2 THEN 'DemiTarif' WHEN 3 THEN 'DemiTarifVisa' END AS tarif_name,
       count(*)::BIGINT AS n_pairs
FROM subscribers s JOIN subscriber_locations l ON s.subscriber_id = l.subscriber_id
GROUP BY 1, 2
