SELECT product_category_name, min(product_category_name_english) AS product_category_name_english
FROM raw_category_translation
WHERE product_category_name IS NOT NULL
GROUP BY ALL
