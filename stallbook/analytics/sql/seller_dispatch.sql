WITH parcels AS (
    SELECT
        seller_id,
        order_delivered_carrier_date > min(shipping_limit_date) AS left_late,
        order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS came_late
    FROM staged_items
    JOIN staged_orders USING (order_id)
    WHERE order_purchase_timestamp IS NOT NULL
    GROUP BY seller_id, order_id, order_delivered_carrier_date, came_late
)
SELECT
    seller_id,
    count(*) AS shipped_orders,
    count(*) FILTER (left_late) AS late_dispatches,
    round(100000 * late_dispatches // count(*) * 0.001, 2)::DECIMAL(10, 2) AS late_dispatch_pct,
    count(*) FILTER (came_late) AS late_deliveries,
    count(*) FILTER (came_late AND left_late) AS late_after_late_dispatch
FROM parcels
WHERE left_late IS NOT NULL
GROUP BY seller_id
