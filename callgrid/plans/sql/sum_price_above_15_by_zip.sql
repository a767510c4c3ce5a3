-- sum_price_above_15_by_zip
SELECT zip, sum(price)::BIGINT AS sum_price FROM listings WHERE price > 15
GROUP BY zip ORDER BY zip NULLS FIRST
