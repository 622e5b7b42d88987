SELECT
    order_id,
    order_item_id,
    strftime(order_purchase_timestamp, '%Y%m%d')::INT AS order_date_id,
    customer_id,
    seller_id,
    product_id,
    order_status,
    payment_type,
    price AS item_price,
    freight_value,
    payment_value,
    payment_installments,
    review_score,
    order_purchase_timestamp AS order_purchase_ts,
    order_delivered_customer_date AS delivered_customer_ts,
    order_estimated_delivery_date AS estimated_delivery_ts
FROM staged_items
JOIN staged_orders USING (order_id)
LEFT JOIN last_payments USING (order_id)
LEFT JOIN latest_reviews USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
