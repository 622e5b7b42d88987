WITH counted (table_name, raw_rows, keyed_rows, parented_rows, staged_rows) AS (
    SELECT 'category_translation', count(*), count(product_category_name),
        count(product_category_name), (SELECT count(*) FROM staged_translations)
    FROM raw_category_translation
    UNION ALL
    SELECT 'customers', count(*), count(customer_id), count(customer_id),
        (SELECT count(*) FROM staged_customers)
    FROM raw_customers
    UNION ALL
    SELECT 'sellers', count(*), count(seller_id), count(seller_id),
        (SELECT count(*) FROM staged_sellers)
    FROM raw_sellers
    UNION ALL
    SELECT 'products', count(*), count(product_id), count(product_id),
        (SELECT count(*) FROM staged_products)
    FROM raw_products
    UNION ALL
    SELECT 'orders', count(*), count(order_id),
        count(order_id) FILTER (customer_id IN (SELECT customer_id FROM staged_customers)),
        (SELECT count(*) FROM staged_orders)
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', count(*), count(order_id || order_item_id),
        count(order_item_id) FILTER (
            order_id IN (SELECT order_id FROM staged_orders)
            AND product_id IN (SELECT product_id FROM staged_products)
            AND seller_id IN (SELECT seller_id FROM staged_sellers)
        ),
        (SELECT count(*) FROM staged_items)
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', count(*), count(order_id || payment_sequential),
        count(payment_sequential) FILTER (order_id IN (SELECT order_id FROM staged_orders)),
        (SELECT count(*) FROM staged_payments)
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', count(*), count(review_id),
        count(review_id) FILTER (order_id IN (SELECT order_id FROM staged_orders)),
        (SELECT count(*) FROM staged_reviews)
    FROM raw_order_reviews
)
SELECT
    table_name,
    raw_rows,
    raw_rows - keyed_rows AS null_key_rows,
    keyed_rows - parented_rows AS orphan_rows,
    parented_rows - staged_rows AS duplicate_rows,
    staged_rows
FROM counted
