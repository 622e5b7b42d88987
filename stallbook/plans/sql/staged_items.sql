SELECT *
FROM raw_order_items AS whole_row
WHERE order_item_id IS NOT NULL
    AND order_id IN (SELECT order_id FROM staged_orders)
    AND product_id IN (SELECT product_id FROM staged_products)
    AND seller_id IN (SELECT seller_id FROM staged_sellers)
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY whole_row) = 1
