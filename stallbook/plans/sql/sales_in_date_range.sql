SELECT
    order_id, order_item_id, order_date_id, customer_id, seller_id, product_id, item_price,
    freight_value
FROM sales_fact
WHERE order_date_id BETWEEN 20231115 AND 20240229
