-- dataframe_notes
SELECT l.zip, l.street, l.price, z.price_index
FROM listings l JOIN zip_index z ON l.zip = z.zip
