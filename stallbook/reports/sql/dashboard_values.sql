WITH points (report, place, label, names, numbers) AS (
    SELECT 'sales_trend_day', rank() OVER (ORDER BY label), label,
        ['orders', 'gmv_brl'], [orders, gmv_brl]
    FROM daily_trend
    UNION ALL
    SELECT 'sales_trend_hour', rank() OVER (ORDER BY label), label,
        ['orders', 'gmv_brl'], [orders, gmv_brl]
    FROM hourly_trend
    UNION ALL
    SELECT 'transaction_by_year', rank() OVER (ORDER BY year), year::TEXT, ['gmv_brl'], [gmv_brl]
    FROM sales_by_year
    UNION ALL
    SELECT 'best_category_by_orders', rank() OVER (ORDER BY orders DESC, category) AS place,
        category, ['orders'], [orders]
    FROM best_categories
    QUALIFY place <= 8
    UNION ALL
    SELECT 'payment_mix', rank() OVER (ORDER BY rows_cnt DESC, payment_type), payment_type,
        ['counts'], [rows_cnt]
    FROM items_by_payment_type
    UNION ALL
    SELECT 'orders_revenue_by_dow', rank() OVER (ORDER BY dow), label,
        ['orders', 'gross_revenue'], [orders, gross_revenue]
    FROM sales_by_weekday
    UNION ALL
    SELECT 'orders_revenue_by_hour', rank() OVER (ORDER BY hour), hour::TEXT,
        ['orders', 'gross_revenue'], [orders, gross_revenue]
    FROM sales_by_hour
),
table_lines (report, is_total, total_orders, label_name, label, names, numbers) AS (
    SELECT 'state_key_metrics', is_total, total_orders, 'state', state,
        ['total_orders', 'gross_revenue', 'aov'], [total_orders, gross_revenue, aov]
    FROM state_table
    UNION ALL
    SELECT 'category_key_metrics', is_total, total_orders, 'category', category,
        ['total_orders', 'gross_revenue', 'aov', 'avg_basket_size', 'cancel_rate'],
        [total_orders, gross_revenue, aov, avg_basket_size, cancel_rate]
    FROM category_table
),
placed_lines AS (
    SELECT
        *,
        rank() OVER (PARTITION BY report ORDER BY is_total, total_orders DESC, label) AS place,
        if(is_total, 'total.', format('rows[{}].', place - 1)) AS prefix
    FROM table_lines
),
scalars (report, path, text_value, number_value) AS (
    SELECT report, format('labels[{}]', place - 1), label, NULL FROM points
    UNION ALL
    SELECT report, format('{}[{}]', unnest(names), place - 1), NULL, unnest(numbers) FROM points
    UNION ALL SELECT report, prefix || label_name, label, NULL FROM placed_lines
    UNION ALL SELECT report, prefix || unnest(names), NULL, unnest(numbers) FROM placed_lines
    UNION ALL
    SELECT 'kpi_overview', unnest(['orders_cnt', 'gmv_brl', 'unique_customers', 'avg_review']),
        NULL, unnest([orders_cnt, gmv_brl, unique_customers, avg_review])
    FROM overview
    UNION ALL SELECT 'sales_trend_day', 'grain', 'day', NULL
    UNION ALL SELECT 'sales_trend_hour', 'grain', 'hour', NULL
    UNION ALL SELECT 'best_category_by_orders', 'limit', NULL, 8
)
SELECT report, path, text_value, number_value::DECIMAL(22, 4) AS number_value FROM scalars
