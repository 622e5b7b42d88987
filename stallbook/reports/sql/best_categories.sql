SELECT category, count(DISTINCT order_id) AS orders
FROM sold_items
GROUP BY ALL
ORDER BY orders DESC, category
LIMIT 10
