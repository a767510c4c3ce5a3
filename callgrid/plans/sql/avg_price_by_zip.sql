-- avg_price_by_zip
SELECT zip, avg(price) AS avg_price FROM listings GROUP BY zip
