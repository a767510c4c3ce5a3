-- order_lines_not_on_menu
SELECT order_id, line_no, kind, price FROM taco_order_lines o
WHERE NOT EXISTS (SELECT 1 FROM menu m WHERE m.kind = o.kind)
