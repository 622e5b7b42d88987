WITH persons AS (
    SELECT
        customer_unique_id,
        min(purchase_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(purchase_month)) AS cohort_size
    FROM sold_items
    WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id
)
SELECT
    cohort_month,
    date_diff('month', cohort_month, purchase_month)::INT AS months_since,
    count(DISTINCT customer_unique_id) AS customers,
    round(100000 * customers // cohort_size * 0.001, 2)::DECIMAL(10, 2) AS retention_pct,
    sum(item_value)::DECIMAL(18, 2) AS gmv
FROM sold_items
JOIN persons USING (customer_unique_id)
GROUP BY cohort_month, purchase_month, cohort_size
