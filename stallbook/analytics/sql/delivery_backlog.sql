SELECT
    full_date,
    count(order_id) AS open_orders,
    count(order_id) FILTER (order_estimated_delivery_date::DATE < full_date) AS overdue_orders
FROM date_dimension
LEFT JOIN (SELECT * FROM staged_orders WHERE trim(order_status, ' ') IS DISTINCT FROM 'canceled')
    ON order_purchase_timestamp::DATE <= full_date
    AND ifnull(order_delivered_customer_date::DATE, DATE 'infinity') > full_date
GROUP BY ALL
