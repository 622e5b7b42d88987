SELECT * REPLACE (NULL::DECIMAL(18, 4) AS cancel_rate)
FROM category_cancellations
ORDER BY is_total, total_orders DESC, category
