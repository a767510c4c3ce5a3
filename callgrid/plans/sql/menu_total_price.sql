-- menu_total_price
SELECT CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total FROM menu
