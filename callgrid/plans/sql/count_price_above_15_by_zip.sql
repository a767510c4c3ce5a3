-- count_price_above_15_by_zip
SELECT zip, count(*)::BIGINT AS n_above FROM listings WHERE price > 15
GROUP BY zip ORDER BY zip NULLS FIRST
