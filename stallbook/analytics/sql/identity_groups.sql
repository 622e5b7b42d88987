WITH RECURSIVE claims AS (
    SELECT DISTINCT customer_id, customer_unique_id
    FROM raw_customers
    WHERE customer_id IS NOT NULL AND customer_unique_id IS NOT NULL
),
reached (customer_id, origin) AS (
    SELECT customer_id, min(customer_unique_id) FROM claims GROUP BY ALL
    UNION
    SELECT other.customer_id, origin
    FROM reached
    JOIN claims AS own USING (customer_id)
    JOIN claims AS other USING (customer_unique_id)
    WHERE origin < own.customer_unique_id
),
grouped AS (
    SELECT customer_id, customer_unique_id, min(origin) AS group_id
    FROM claims
    JOIN reached USING (customer_id)
    GROUP BY ALL
)
SELECT DISTINCT
    customer_unique_id,
    group_id,
    count(DISTINCT customer_unique_id) OVER (PARTITION BY group_id) AS group_size,
    count(DISTINCT customer_id) OVER (PARTITION BY group_id) AS customer_ids
FROM grouped
