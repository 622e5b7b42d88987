SELECT
    category_name,
    count(DISTINCT product_id) AS products,
    count(*) AS items_cnt,
    sum(item_value)::DECIMAL(18, 2) AS gmv,
    (
        SELECT min(product_category_name_english)
        FROM raw_category_translation
        WHERE lower(trim(product_category_name, E' \t')) = lower(trim(category_name, E' \t'))
    ) AS likely_english
FROM sold_items
JOIN product_dimension USING (product_id)
WHERE category_name IS NOT NULL AND category_english IS NULL
GROUP BY category_name
ORDER BY gmv DESC, category_name
