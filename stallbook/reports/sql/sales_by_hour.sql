SELECT
    hour(order_purchase_ts)::INT AS hour,
    count(DISTINCT order_id) AS orders,
    sum(item_value)::DECIMAL(18, 2) AS gross_revenue
FROM sold_items
GROUP BY ALL
ORDER BY hour
