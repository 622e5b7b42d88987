-- Whole rows compare column by column, with nulls last.
SELECT *
FROM raw_customers AS whole_row
WHERE customer_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY whole_row) = 1
