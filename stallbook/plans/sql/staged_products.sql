SELECT *
FROM raw_products AS whole_row
WHERE product_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY whole_row) = 1
