-- listings_above_15_with_index
SELECT s.zip, s.sum_price, z.price_index
FROM (SELECT zip, sum(price)::BIGINT AS sum_price FROM listings WHERE price > 15 GROUP BY zip) s
JOIN zip_index z ON s.zip = z.zip
