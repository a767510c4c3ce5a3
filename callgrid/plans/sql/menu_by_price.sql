-- menu_by_price
SELECT price, count(*)::BIGINT AS n_kinds, list_sort(list(kind COLLATE "C")) AS kinds
FROM menu GROUP BY price
