WITH exported AS (
    SELECT *, (customer_unique_id, customer_zip_code_prefix, customer_city, customer_state) AS address
    FROM raw_customer_exports AS whole_row
    WHERE customer_id IS NOT NULL AND export_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id, export_date ORDER BY whole_row) = 1
),
changed AS (
    SELECT *
    FROM exported
    QUALIFY address IS DISTINCT FROM lag(address) OVER (PARTITION BY customer_id ORDER BY export_date)
),
versions AS (
    SELECT
        *,
        (row_number() OVER in_order)::INT AS version_no,
        lead(export_date) OVER in_order AS valid_to
    FROM changed
    WINDOW in_order AS (PARTITION BY customer_id ORDER BY export_date)
)
SELECT
    order_id,
    sold_items.customer_id,
    purchase_date,
    earlier.version_no,
    earlier.customer_state AS state_at_purchase,
    latest.customer_state AS current_state,
    sum(item_value)::DECIMAL(18, 2) AS gmv
FROM sold_items
LEFT JOIN versions AS earlier
    ON earlier.customer_id = sold_items.customer_id
    AND earlier.export_date <= purchase_date
    AND coalesce(earlier.valid_to, 'infinity') > purchase_date
LEFT JOIN versions AS latest
    ON latest.customer_id = sold_items.customer_id AND latest.valid_to IS NULL
GROUP BY ALL
