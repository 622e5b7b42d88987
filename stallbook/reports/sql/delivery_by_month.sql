SELECT
    year(purchase_date)::INT AS year,
    month(purchase_date)::INT AS month,
    count(DISTINCT order_id) AS delivered_orders,
    round(1000 * sum(days_late) // count(days_late) * 0.001, 2)::DECIMAL(10, 2) AS avg_days_late
FROM sold_items
WHERE delivered_customer_ts IS NOT NULL
GROUP BY ALL
ORDER BY year, month
