SELECT *
FROM raw_sellers AS whole_row
WHERE seller_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY seller_id ORDER BY whole_row) = 1
