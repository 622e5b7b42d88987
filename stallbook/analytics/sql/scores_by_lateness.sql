SELECT
    days_late,
    count(*) AS orders,
    count(review_score) AS scored_orders,
    round(1000 * sum(review_score) // count(review_score) * 0.001, 2)::DECIMAL(10, 2) AS avg_review
FROM (SELECT DISTINCT order_id, days_late, review_score FROM sold_items)
GROUP BY ALL
