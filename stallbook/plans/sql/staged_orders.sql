SELECT *
FROM raw_orders AS whole_row
WHERE order_id IS NOT NULL AND customer_id IN (SELECT customer_id FROM staged_customers)
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY whole_row) = 1
