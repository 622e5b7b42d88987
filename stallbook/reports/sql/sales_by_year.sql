SELECT year(purchase_date)::INT AS year, sum(item_value)::DECIMAL(18, 2) AS gmv_brl
FROM sold_items
GROUP BY ALL
ORDER BY year
