WITH latest AS (
    SELECT *
    FROM raw_customers_next AS whole_row
    WHERE customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY whole_row) = 1
),
changed AS (SELECT * FROM latest EXCEPT SELECT * FROM staged_customers)
SELECT
    *,
    1 AS from_export,
    CASE WHEN customer_id IN (SELECT customer_id FROM changed) THEN 2 END AS until_export
FROM staged_customers
UNION ALL
SELECT *, 2, NULL FROM changed
