WITH monthly AS (
    SELECT category, purchase_month AS month, sum(item_value) AS gmv FROM sold_items GROUP BY ALL
)
SELECT
    this.category,
    this.month,
    this.gmv::DECIMAL(18, 2) AS gmv,
    ifnull(prior.gmv, 0)::DECIMAL(18, 2) AS previous_gmv,
    round(
        (10000000 * (this.gmv - prior.gmv))::HUGEINT // nullif(100 * prior.gmv, 0)::HUGEINT * 0.001,
        2
    )::DECIMAL(18, 2) AS growth_pct,
    (sum(this.gmv) OVER (PARTITION BY this.category ORDER BY this.month))::DECIMAL(18, 2)
        AS running_gmv
FROM monthly AS this
LEFT JOIN monthly AS prior
    ON prior.category = this.category AND prior.month = this.month - INTERVAL 1 MONTH
