WITH checked AS (
    SELECT
        *,
        CASE
            WHEN order_id IS NULL OR order_item_id IS NULL THEN 'null_key'
            WHEN order_id NOT IN (SELECT order_id FROM staged_orders) THEN 'unknown_order'
            WHEN product_id IS NULL OR product_id NOT IN (SELECT product_id FROM staged_products)
                THEN 'unknown_product'
            WHEN seller_id IS NULL OR seller_id NOT IN (SELECT seller_id FROM staged_sellers)
                THEN 'unknown_seller'
        END AS fault
    FROM raw_order_items
)
SELECT
    * EXCLUDE (fault),
    CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN row_number() OVER (PARTITION BY order_id, order_item_id, fault ORDER BY checked) > 1
            THEN 'duplicate'
        WHEN order_id IN (SELECT order_id FROM staged_orders WHERE order_purchase_timestamp IS NULL)
            THEN 'undated_order'
    END AS reason
FROM checked
QUALIFY reason IS NOT NULL
