WITH ranked AS (
    SELECT
        category,
        count(DISTINCT order_id) AS orders,
        row_number() OVER (ORDER BY count(DISTINCT order_id) DESC, category) AS place
    FROM sold_items
    GROUP BY category
)
SELECT 1 AS request_no, 'day' AS applied, label, orders, gmv_brl AS gmv FROM daily_trend
UNION ALL
SELECT 2, 'hour', * FROM hourly_trend
UNION ALL
SELECT 3, 'day', * FROM daily_trend
UNION ALL
SELECT request_no, most::VARCHAR, category, orders, NULL
FROM ranked
JOIN (VALUES (4, 8), (5, 1), (6, 30), (7, 10)) AS limits (request_no, most) ON place <= most
UNION ALL
SELECT 8, NULL, seller_id, count(DISTINCT order_id), sum(item_value)::DECIMAL(18, 2)
FROM sold_items
GROUP BY seller_id
