-- The fact with the attributes and computed columns that reports read.
--
-- DuckDB divides decimals as floats. So reports state an exact ratio by dividing whole numbers to
-- one more place than they show, and rounding that: round(1000 * a // b * 0.001, 2).
SELECT
    sales_fact.*,
    customer_unique_id,
    customer_state,
    coalesce(category_english, category_name, 'unknown') AS category,
    ifnull(item_price, 0) + ifnull(freight_value, 0) AS item_value,
    order_purchase_ts::DATE AS purchase_date,
    date_trunc('month', order_purchase_ts)::DATE AS purchase_month,
    date_diff('day', estimated_delivery_ts::DATE, delivered_customer_ts::DATE)::INT AS days_late
FROM sales_fact
JOIN staged_customers USING (customer_id)
JOIN product_dimension USING (product_id)
