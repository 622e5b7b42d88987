WITH feeds (table_name, column_cnt, row_cnt) AS (
    SELECT 'category_translation', 2, count(*) FROM raw_category_translation
    UNION ALL SELECT 'customers', 5, count(*) FROM raw_customers
    UNION ALL SELECT 'sellers', 4, count(*) FROM raw_sellers
    UNION ALL SELECT 'products', 9, count(*) FROM raw_products
    UNION ALL SELECT 'orders', 8, count(*) FROM raw_orders
    UNION ALL SELECT 'order_items', 7, count(*) FROM raw_order_items
    UNION ALL SELECT 'order_payments', 5, count(*) FROM raw_order_payments
    UNION ALL SELECT 'order_reviews', 7, count(*) FROM raw_order_reviews
    UNION ALL SELECT 'geolocation', 5, count(*) FROM raw_geolocation
)
SELECT 'raw' AS layer, * FROM feeds
UNION ALL
SELECT 'stg', table_name, column_cnt, 0 FROM feeds WHERE table_name <> 'geolocation'
UNION ALL
SELECT 'dm', *, 0
FROM (
    VALUES ('dim_date', 9), ('dim_customer', 5), ('dim_seller', 4), ('dim_product', 4),
        ('dim_order_status', 2), ('dim_payment_type', 2), ('fact_sales', 16)
)
