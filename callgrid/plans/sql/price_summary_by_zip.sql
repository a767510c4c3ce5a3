-- price_summary_by_zip
SELECT zip, count(*)::BIGINT AS n_listings, max(price) AS max_price, avg(price) AS avg_price,
       sum(price) FILTER (WHERE price > 15)::BIGINT AS sum_above,
       count(*) FILTER (WHERE price > 15)::BIGINT AS n_above
FROM listings GROUP BY zip
