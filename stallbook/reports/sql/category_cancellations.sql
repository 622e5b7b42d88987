WITH counted AS (
    SELECT
        grouping(category) = 1 AS is_total,
        category,
        count(DISTINCT order_id) AS total_orders,
        greatest(total_orders, 1) AS divisor,
        ifnull(sum(item_value), 0) AS amount,
        count(*) AS units,
        count(DISTINCT order_id) FILTER (trim(order_status, ' ') = 'canceled') AS cancelled
    FROM sold_items
    GROUP BY ROLLUP (category)
)
SELECT
    is_total,
    if(is_total, 'Total', category) AS category,
    total_orders,
    amount::DECIMAL(18, 2) AS gross_revenue,
    round((1000 * amount)::HUGEINT // divisor * 0.001, 2)::DECIMAL(18, 2) AS aov,
    round(1000 * units // divisor * 0.001, 2)::DECIMAL(18, 2) AS avg_basket_size,
    round(100000 * cancelled // divisor * 0.00001, 4)::DECIMAL(18, 4) AS cancel_rate
FROM counted
ORDER BY is_total, total_orders DESC, category
