SELECT *
FROM raw_order_payments AS whole_row
WHERE payment_sequential IS NOT NULL AND order_id IN (SELECT order_id FROM staged_orders)
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY whole_row) = 1
