-- listing_price_ranks
WITH priced AS (SELECT * FROM listings WHERE zip IS NOT NULL AND price IS NOT NULL)
SELECT street, zip, price, (rank() OVER (PARTITION BY zip ORDER BY price) - 1)::BIGINT AS n_cheaper,
       count(*) OVER (PARTITION BY zip) AS n_listings
FROM priced
