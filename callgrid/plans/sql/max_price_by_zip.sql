-- max_price_by_zip
SELECT zip, max(price) AS max_price FROM listings GROUP BY zip
