SELECT
    ifnull(payment_type, 'unknown') AS payment_type,
    count(DISTINCT order_id) AS orders,
    ifnull(sum(payment_value), 0)::DECIMAL(18, 2) AS total_paid
FROM sold_items
GROUP BY ALL
ORDER BY total_paid DESC, payment_type
