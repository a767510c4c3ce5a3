-- order_totals_per_order
SELECT order_id, count(*)::BIGINT AS n_lines,
       CAST(coalesce(sum(CAST(price AS DECIMAL(18, 2))), 0) AS DOUBLE) AS total
FROM taco_order_lines GROUP BY order_id
