WITH by_member AS (
    SELECT 'customer' AS dimension, customer_id AS member_id, * FROM sales_fact
    UNION ALL
    SELECT 'seller', seller_id, * FROM sales_fact
    UNION ALL
    SELECT 'product', product_id, * FROM sales_fact
),
chosen AS (
    SELECT dimension, member_id
    FROM by_member
    GROUP BY dimension, member_id
    QUALIFY row_number() OVER (PARTITION BY dimension ORDER BY count(*), member_id) = 1
        OR row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, member_id) = 1
)
SELECT * FROM by_member SEMI JOIN chosen USING (dimension, member_id)
