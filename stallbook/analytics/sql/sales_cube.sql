SELECT
    grouping(year, customer_state, category)::INT AS rollup_level,
    year,
    customer_state,
    category,
    count(DISTINCT order_id) AS orders,
    count(*) AS items_cnt,
    sum(item_value)::DECIMAL(18, 2) AS gmv
FROM (SELECT *, year(purchase_date)::INT AS year FROM sold_items)
GROUP BY CUBE (year, customer_state, category)
HAVING count(*) > 0
