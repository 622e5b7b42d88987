SELECT
    category,
    sum(item_value)::DECIMAL(18, 2) AS gmv_brl,
    round(
        (10000000 * sum(item_value))::HUGEINT
        // nullif(100 * sum(sum(item_value)) OVER (), 0)::HUGEINT * 0.001,
        2
    )::DECIMAL(10, 2) AS revenue_share_pct,
    count(*) AS items_cnt
FROM sold_items
GROUP BY category
ORDER BY gmv_brl DESC, category
