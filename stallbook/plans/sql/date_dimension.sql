WITH days AS (
    SELECT
        unnest(generate_series(
            min(order_purchase_timestamp::DATE), max(order_purchase_timestamp::DATE), INTERVAL 1 DAY
        ))::DATE AS full_date
    FROM staged_orders
)
SELECT
    strftime(full_date, '%Y%m%d')::INT AS date_id,
    full_date,
    year(full_date)::INT AS year,
    month(full_date)::INT AS month,
    day(full_date)::INT AS day,
    quarter(full_date)::INT AS quarter,
    strftime(full_date, '%b') AS month_name,
    strftime(full_date, '%a') AS day_name,
    day_name IN ('Sat', 'Sun') AS is_weekend
FROM days
