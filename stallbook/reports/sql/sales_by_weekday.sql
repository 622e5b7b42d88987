SELECT
    isodow(purchase_date)::INT AS dow,
    strftime(purchase_date, '%a') AS label,
    count(DISTINCT order_id) AS orders,
    sum(item_value)::DECIMAL(18, 2) AS gross_revenue
FROM sold_items
GROUP BY ALL
ORDER BY dow
