-- kind_counts_in_orders
SELECT kind, count(*)::BIGINT AS n_lines FROM taco_order_lines GROUP BY kind
