WITH steps AS (
    SELECT
        *,
        order_approved_at::DATE - order_purchase_timestamp::DATE AS approving,
        order_delivered_carrier_date::DATE - order_approved_at::DATE AS packing,
        order_delivered_customer_date::DATE - order_delivered_carrier_date::DATE AS transit
    FROM staged_orders
    WHERE order_purchase_timestamp IS NOT NULL
)
SELECT
    date_trunc('month', order_purchase_timestamp)::DATE AS month,
    count(*) AS placed,
    count(order_approved_at) AS approved,
    count(order_delivered_carrier_date) AS shipped,
    count(order_delivered_customer_date) AS delivered,
    count(*) FILTER (trim(order_status, ' ') = 'canceled') AS canceled,
    round(1000 * sum(approving) // count(approving) * 0.001, 2)::DECIMAL(10, 2) AS days_to_approve,
    round(1000 * sum(packing) // count(packing) * 0.001, 2)::DECIMAL(10, 2) AS days_to_ship,
    round(1000 * sum(transit) // count(transit) * 0.001, 2)::DECIMAL(10, 2) AS days_in_transit
FROM steps
GROUP BY month
ORDER BY month
