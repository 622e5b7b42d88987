WITH latest AS (
    SELECT *
    FROM raw_customers_next AS whole_row
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY whole_row) = 1
),
compared AS (
    SELECT
        customer_id,
        unnest(['customer_unique_id', 'customer_city', 'customer_state']) AS column_name,
        unnest([s.customer_unique_id, s.customer_city, s.customer_state]) AS stored_value,
        unnest([l.customer_unique_id, l.customer_city, l.customer_state]) AS latest_value
    FROM staged_customers AS s
    JOIN latest AS l USING (customer_id)
)
SELECT * FROM compared WHERE stored_value IS DISTINCT FROM latest_value
