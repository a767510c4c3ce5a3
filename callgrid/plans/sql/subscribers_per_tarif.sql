-- subscribers_per_tarif
SELECT tarif.tarif AS tarif_code, CASE tarif.tarif WHEN 1 THEN 'AG' WHEN 2 THEN 'DemiTarif' WHEN 3 THEN 'DemiTarifVisa' END AS tarif_name,
       count(*)::BIGINT AS n_rows
FROM subscribers GROUP BY 1, 2
