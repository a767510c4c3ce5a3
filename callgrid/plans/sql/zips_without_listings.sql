-- zips_without_listings
SELECT zip, price_index FROM zip_index z
WHERE NOT EXISTS (SELECT 1 FROM listings l WHERE l.zip = z.zip)
