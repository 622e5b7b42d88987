SELECT
    seller_id,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_cnt,
    sum(item_value)::DECIMAL(18, 2) AS gmv,
    round(1000 * sum(review_score) // count(review_score) * 0.001, 2)::DECIMAL(10, 2) AS avg_review,
    round(100000 * sum((days_late > 0)::INT) // count(days_late) * 0.001, 2)::DECIMAL(10, 2)
        AS late_rate_pct,
    rank() OVER (ORDER BY sum(item_value) DESC) AS gmv_rank
FROM sold_items
GROUP BY seller_id
