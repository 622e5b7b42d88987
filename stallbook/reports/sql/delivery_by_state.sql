SELECT
    customer_state,
    round(1000 * sum(days_late) // count(*) * 0.001, 2)::DECIMAL(10, 2) AS avg_delivery_days,
    round(100000 * count_if(days_late > 0) // count(*) * 0.001, 2)::DECIMAL(10, 2) AS late_rate_pct,
    count(*) AS items_cnt
FROM sold_items
WHERE days_late IS NOT NULL
GROUP BY ALL
ORDER BY customer_state
