-- menu_sales_report
WITH sold AS (
    SELECT m.kind, m.price AS list_price, l.order_id, l.price, l.order_id IS NOT NULL AS is_line
    FROM menu m FULL JOIN taco_order_lines l ON upper(trim(m.kind, ' ')) = upper(trim(l.kind, ' '))
)
SELECT kind, count(*) FILTER (is_line) AS n_lines, count(DISTINCT order_id) AS n_orders,
       coalesce(sum(price), 0) AS revenue, count(*) FILTER (price < list_price) AS n_below_list
FROM sold GROUP BY kind
