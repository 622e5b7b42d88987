SELECT * FROM stored_row_counts
UNION ALL SELECT 'dm', 'v_kpi_monthly', count(*) FROM monthly_kpis
UNION ALL SELECT 'dm', 'v_kpi_sales_by_state', count(*) FROM sales_by_state
UNION ALL SELECT 'dm', 'v_kpi_top_categories', count(*) FROM category_item_revenue
UNION ALL SELECT 'dm', 'v_kpi_sla', count(*) FROM delivery_by_month
UNION ALL SELECT 'dm', 'v_kpi_payment_mix', count(*) FROM last_payment_mix
UNION ALL SELECT 'dm', 'v_monthly_gmv', count(*) FROM monthly_gmv
UNION ALL SELECT 'dm', 'v_review_distribution', count(*) FROM review_distribution
UNION ALL SELECT 'dm', 'v_delivery_by_state', count(*) FROM delivery_by_state
UNION ALL SELECT 'dm', 'v_top_categories', count(*) FROM category_shares
