SELECT 'stg' AS layer, 'category_translation' AS table_name, count(*) AS row_cnt
FROM staged_translations
UNION ALL SELECT 'stg', 'customers', count(*) FROM staged_customers
UNION ALL SELECT 'stg', 'sellers', count(*) FROM staged_sellers
UNION ALL SELECT 'stg', 'products', count(*) FROM staged_products
UNION ALL SELECT 'stg', 'orders', count(*) FROM staged_orders
UNION ALL SELECT 'stg', 'order_items', count(*) FROM staged_items
UNION ALL SELECT 'stg', 'order_payments', count(*) FROM staged_payments
UNION ALL SELECT 'stg', 'order_reviews', count(*) FROM staged_reviews
UNION ALL SELECT 'dm', 'dim_date', count(*) FROM date_dimension
UNION ALL SELECT 'dm', 'dim_customer', count(*) FROM staged_customers
UNION ALL SELECT 'dm', 'dim_seller', count(*) FROM staged_sellers
UNION ALL SELECT 'dm', 'dim_product', count(*) FROM staged_products
UNION ALL SELECT 'dm', 'dim_order_status', count(DISTINCT order_status) FROM staged_orders
UNION ALL SELECT 'dm', 'dim_payment_type', count(DISTINCT payment_type) FROM staged_payments
UNION ALL SELECT 'dm', 'fact_sales', count(*) FROM sales_fact
