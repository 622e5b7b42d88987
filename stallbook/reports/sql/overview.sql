SELECT
    count(DISTINCT order_id) AS orders_cnt,
    ifnull(sum(item_value), 0)::DECIMAL(18, 2) AS gmv_brl,
    count(DISTINCT customer_unique_id) AS unique_customers,
    ifnull(round(10000 * sum(review_score) // count(review_score) * 0.0001, 3), 0)::DECIMAL(10, 3)
        AS avg_review
FROM sold_items
