SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY sum(item_value) DESC, product_id))::INT
        AS product_rank,
    product_id,
    sum(item_value)::DECIMAL(18, 2) AS gmv,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_cnt
FROM sold_items
GROUP BY category, product_id
QUALIFY product_rank <= 5
