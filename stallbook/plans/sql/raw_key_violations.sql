WITH per_key (table_name, copies, variants) AS (
    SELECT 'category_translation', count(*), count(DISTINCT t) FROM raw_category_translation AS t
    WHERE product_category_name IS NOT NULL GROUP BY product_category_name
    UNION ALL
    SELECT 'customers', count(*), count(DISTINCT t) FROM raw_customers AS t
    WHERE customer_id IS NOT NULL GROUP BY customer_id
    UNION ALL
    SELECT 'sellers', count(*), count(DISTINCT t) FROM raw_sellers AS t
    WHERE seller_id IS NOT NULL GROUP BY seller_id
    UNION ALL
    SELECT 'products', count(*), count(DISTINCT t) FROM raw_products AS t
    WHERE product_id IS NOT NULL GROUP BY product_id
    UNION ALL
    SELECT 'orders', count(*), count(DISTINCT t) FROM raw_orders AS t
    WHERE order_id IS NOT NULL GROUP BY order_id
    UNION ALL
    SELECT 'order_items', count(*), count(DISTINCT t) FROM raw_order_items AS t
    WHERE order_id || order_item_id IS NOT NULL GROUP BY order_id, order_item_id
    UNION ALL
    SELECT 'order_payments', count(*), count(DISTINCT t) FROM raw_order_payments AS t
    WHERE order_id || payment_sequential IS NOT NULL GROUP BY order_id, payment_sequential
    UNION ALL
    SELECT 'order_reviews', count(*), count(DISTINCT t) FROM raw_order_reviews AS t
    WHERE review_id IS NOT NULL GROUP BY review_id
    UNION ALL
    -- One clean key per table, so that empty tables are listed too.
    SELECT
        unnest([
            'category_translation', 'customers', 'sellers', 'products', 'orders', 'order_items',
            'order_payments', 'order_reviews'
        ]),
        1,
        1
)
SELECT
    table_name,
    count(*) FILTER (copies > 1) AS repeated_keys,
    sum(copies - 1)::BIGINT AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM per_key
GROUP BY ALL
