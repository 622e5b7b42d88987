WITH cancelled AS (
    SELECT order_id AS cancelled_id FROM staged_orders WHERE trim(order_status, ' ') = 'canceled'
),
counted (table_name, rows_before, rows_deleted) AS (
    SELECT 'orders', count(*), count(cancelled_id)
    FROM staged_orders LEFT JOIN cancelled ON order_id = cancelled_id
    UNION ALL
    SELECT 'order_items', count(*), count(cancelled_id)
    FROM staged_items LEFT JOIN cancelled ON order_id = cancelled_id
    UNION ALL
    SELECT 'order_payments', count(*), count(cancelled_id)
    FROM staged_payments LEFT JOIN cancelled ON order_id = cancelled_id
    UNION ALL
    SELECT 'order_reviews', count(*), count(cancelled_id)
    FROM staged_reviews LEFT JOIN cancelled ON order_id = cancelled_id
)
SELECT *, rows_before - rows_deleted AS rows_after FROM counted
