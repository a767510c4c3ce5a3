-- kinds_ordered_together
WITH held AS (
    SELECT DISTINCT order_id, upper(trim(kind, ' ')) AS kind FROM taco_order_lines
    WHERE trim(kind, ' ') <> ''
),
counts AS (SELECT kind, count(*) AS n FROM held GROUP BY kind)
SELECT a.kind AS kind_a, b.kind AS kind_b, count(*)::BIGINT AS n_orders,
       count(*) * (SELECT count(DISTINCT order_id) FROM taco_order_lines)::DOUBLE / (any_value(x.n) * any_value(y.n)) AS lift
FROM held a JOIN held b ON a.order_id = b.order_id AND a.kind < b.kind
JOIN counts x ON x.kind = a.kind JOIN counts y ON y.kind = b.kind
GROUP BY a.kind, b.kind
