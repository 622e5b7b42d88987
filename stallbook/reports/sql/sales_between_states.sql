SELECT
    seller_state,
    customer_state,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_cnt,
    sum(item_value)::DECIMAL(18, 2) AS gmv
FROM sold_items
JOIN staged_sellers USING (seller_id)
WHERE order_date_id BETWEEN 20241001 AND 20241231
GROUP BY ALL
