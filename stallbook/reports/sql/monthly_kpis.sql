SELECT
    year(purchase_date)::INT AS year,
    month(purchase_date)::INT AS month,
    count(DISTINCT order_id) AS orders,
    sum(item_value)::DECIMAL(18, 2) AS gmv,
    round(1000 * sum(review_score) // count(review_score) * 0.001, 2)::DECIMAL(10, 2) AS avg_review
FROM sold_items
GROUP BY ALL
ORDER BY year, month
