SELECT
    grouping(customer_state) = 1 AS is_total,
    if(is_total, 'Total', customer_state) AS state,
    count(DISTINCT order_id) AS total_orders,
    ifnull(sum(item_value), 0)::DECIMAL(18, 2) AS gross_revenue,
    ifnull(round((1000 * sum(item_value))::HUGEINT // total_orders * 0.001, 2), 0)::DECIMAL(18, 2)
        AS aov
FROM sold_items
GROUP BY ROLLUP (customer_state)
ORDER BY is_total, total_orders DESC, state
