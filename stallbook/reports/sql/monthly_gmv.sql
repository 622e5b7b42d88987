SELECT
    purchase_month AS month,
    sum(item_value)::DECIMAL(18, 2) AS gmv_brl,
    count(DISTINCT order_id) AS orders_cnt,
    round((1000 * sum(item_value))::HUGEINT // orders_cnt * 0.001, 2)::DECIMAL(18, 2) AS aov_brl
FROM sold_items
GROUP BY purchase_month
ORDER BY month
