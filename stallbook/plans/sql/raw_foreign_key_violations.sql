SELECT
    'orders' AS table_name,
    'customer_id' AS column_name,
    'customers' AS parent_table,
    count(customer_id) AS violations,
    count(DISTINCT customer_id) AS missing_keys
FROM raw_orders ANTI JOIN raw_customers USING (customer_id)
UNION ALL
SELECT 'order_items', 'order_id', 'orders', count(order_id), count(DISTINCT order_id)
FROM raw_order_items ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'order_items', 'product_id', 'products', count(product_id), count(DISTINCT product_id)
FROM raw_order_items ANTI JOIN raw_products USING (product_id)
UNION ALL
SELECT 'order_items', 'seller_id', 'sellers', count(seller_id), count(DISTINCT seller_id)
FROM raw_order_items ANTI JOIN raw_sellers USING (seller_id)
UNION ALL
SELECT 'order_payments', 'order_id', 'orders', count(order_id), count(DISTINCT order_id)
FROM raw_order_payments ANTI JOIN raw_orders USING (order_id)
UNION ALL
SELECT 'order_reviews', 'order_id', 'orders', count(order_id), count(DISTINCT order_id)
FROM raw_order_reviews ANTI JOIN raw_orders USING (order_id)
