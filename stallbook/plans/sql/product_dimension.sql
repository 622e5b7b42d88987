-- All columns but the surrogate key, whose values are arbitrary.
SELECT
    product_id,
    product_category_name AS category_name,
    product_category_name_english AS category_english
FROM staged_products
LEFT JOIN staged_translations USING (product_category_name)
