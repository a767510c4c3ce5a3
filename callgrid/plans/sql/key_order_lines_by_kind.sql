-- key_order_lines_by_kind
SELECT kind, {'kind': kind, 'price': price} AS line FROM taco_order_lines
