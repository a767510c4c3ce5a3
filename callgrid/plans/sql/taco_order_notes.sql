-- taco_order_notes
SELECT kind, count(*)::BIGINT AS n_lines, list_sort(list(price), 'ASC', 'NULLS FIRST') AS prices
FROM taco_order_lines GROUP BY kind
