SELECT category, count(*) AS items_sold, ifnull(sum(item_price), 0)::DECIMAL(18, 2) AS revenue_items
FROM sold_items
GROUP BY ALL
ORDER BY revenue_items DESC, category
