SELECT kind, price, count(*) AS n
FROM taco_order_lines GROUP BY ALL
