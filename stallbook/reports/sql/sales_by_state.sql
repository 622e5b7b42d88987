SELECT customer_state, count(DISTINCT order_id) AS orders, sum(item_value)::DECIMAL(18, 2) AS gmv
FROM sold_items
GROUP BY ALL
ORDER BY gmv DESC, customer_state
