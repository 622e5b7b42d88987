SELECT
    customer_unique_id,
    min(purchase_date) AS first_purchase,
    max(purchase_date) AS last_purchase,
    ((SELECT max(purchase_date) FROM sold_items) - max(purchase_date))::INT AS recency_days,
    count(DISTINCT order_id) AS orders,
    sum(item_value)::DECIMAL(18, 2) AS gmv,
    round((1000 * sum(item_value))::HUGEINT // orders * 0.001, 2)::DECIMAL(18, 2) AS aov
FROM sold_items
WHERE customer_unique_id IS NOT NULL
GROUP BY customer_unique_id
