-- map_order_values
SELECT kind, kind AS value FROM taco_order_lines
