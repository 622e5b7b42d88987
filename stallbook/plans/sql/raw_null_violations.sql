WITH counted (table_name, column_name, row_cnt, filled) AS (
    SELECT 'category_translation', 'product_category_name', count(*), count(product_category_name)
    FROM raw_category_translation
    UNION ALL SELECT 'customers', 'customer_id', count(*), count(customer_id) FROM raw_customers
    UNION ALL SELECT 'sellers', 'seller_id', count(*), count(seller_id) FROM raw_sellers
    UNION ALL SELECT 'products', 'product_id', count(*), count(product_id) FROM raw_products
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'customer_id']), count(*),
        unnest([count(order_id), count(customer_id)])
    FROM raw_orders
    UNION ALL
    SELECT 'order_items', unnest(['order_id', 'order_item_id', 'product_id', 'seller_id']),
        count(*),
        unnest([count(order_id), count(order_item_id), count(product_id), count(seller_id)])
    FROM raw_order_items
    UNION ALL
    SELECT 'order_payments', unnest(['order_id', 'payment_sequential']), count(*),
        unnest([count(order_id), count(payment_sequential)])
    FROM raw_order_payments
    UNION ALL
    SELECT 'order_reviews', unnest(['review_id', 'order_id']), count(*),
        unnest([count(review_id), count(order_id)])
    FROM raw_order_reviews
)
SELECT table_name, column_name, row_cnt, row_cnt - filled AS violations FROM counted
