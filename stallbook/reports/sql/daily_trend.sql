SELECT
    strftime(order_purchase_ts, '%Y-%m-%d') AS label,
    count(DISTINCT order_id) AS orders,
    sum(item_value)::DECIMAL(18, 2) AS gmv_brl
FROM sold_items
GROUP BY ALL
ORDER BY label
