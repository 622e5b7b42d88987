SELECT *
FROM raw_order_reviews AS whole_row
WHERE review_id IS NOT NULL AND order_id IN (SELECT order_id FROM staged_orders)
QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY whole_row) = 1
