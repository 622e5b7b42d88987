-- Every view as rows of JSON, with one blank row so that an empty view keeps its columns.
WITH one AS (SELECT 1),
view_rows (view_name, is_real, cells) AS (
    SELECT 'v_kpi_monthly', TRUE, to_json(v) FROM monthly_kpis AS v
    UNION ALL SELECT 'v_kpi_sales_by_state', TRUE, to_json(v) FROM sales_by_state AS v
    UNION ALL SELECT 'v_kpi_top_categories', TRUE, to_json(v) FROM category_item_revenue AS v
    UNION ALL SELECT 'v_kpi_sla', TRUE, to_json(v) FROM delivery_by_month AS v
    UNION ALL SELECT 'v_kpi_payment_mix', TRUE, to_json(v) FROM last_payment_mix AS v
    UNION ALL SELECT 'v_monthly_gmv', TRUE, to_json(v) FROM monthly_gmv AS v
    UNION ALL SELECT 'v_review_distribution', TRUE, to_json(v) FROM review_distribution AS v
    UNION ALL SELECT 'v_delivery_by_state', TRUE, to_json(v) FROM delivery_by_state AS v
    UNION ALL SELECT 'v_top_categories', TRUE, to_json(v) FROM category_shares AS v
    UNION ALL
    SELECT 'v_kpi_monthly', FALSE, to_json(v) FROM one LEFT JOIN monthly_kpis AS v ON FALSE
    UNION ALL
    SELECT 'v_kpi_sales_by_state', FALSE, to_json(v) FROM one LEFT JOIN sales_by_state AS v ON FALSE
    UNION ALL
    SELECT 'v_kpi_top_categories', FALSE, to_json(v)
    FROM one LEFT JOIN category_item_revenue AS v ON FALSE
    UNION ALL
    SELECT 'v_kpi_sla', FALSE, to_json(v) FROM one LEFT JOIN delivery_by_month AS v ON FALSE
    UNION ALL
    SELECT 'v_kpi_payment_mix', FALSE, to_json(v) FROM one LEFT JOIN last_payment_mix AS v ON FALSE
    UNION ALL
    SELECT 'v_monthly_gmv', FALSE, to_json(v) FROM one LEFT JOIN monthly_gmv AS v ON FALSE
    UNION ALL
    SELECT 'v_review_distribution', FALSE, to_json(v)
    FROM one LEFT JOIN review_distribution AS v ON FALSE
    UNION ALL
    SELECT 'v_delivery_by_state', FALSE, to_json(v)
    FROM one LEFT JOIN delivery_by_state AS v ON FALSE
    UNION ALL
    SELECT 'v_top_categories', FALSE, to_json(v) FROM one LEFT JOIN category_shares AS v ON FALSE
),
view_cells AS (
    SELECT
        view_name,
        is_real,
        cells,
        unnest(json_keys(cells)) AS column_name,
        generate_subscripts(json_keys(cells), 1)::INT AS column_no
    FROM view_rows
)
SELECT
    view_name,
    column_name,
    column_no,
    count(*) FILTER (is_real) AS row_cnt,
    count(cells ->> column_name) AS filled_cnt,
    sum(try_cast(cells ->> column_name AS DECIMAL(28, 2))) FILTER (
        column_name NOT IN ('customer_state', 'category', 'payment_type')
    )::DECIMAL(28, 2) AS column_sum
FROM view_cells
GROUP BY ALL
