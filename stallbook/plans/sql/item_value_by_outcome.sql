WITH outcomes AS (
    SELECT reason AS outcome, ifnull(price, 0) + ifnull(freight_value, 0) AS amount
    FROM rejected_items
    UNION ALL
    SELECT 'sold', item_value FROM sold_items
)
SELECT
    outcome,
    count(*) AS items_cnt,
    sum(amount)::DECIMAL(18, 2) AS gmv,
    round(
        (10000000 * sum(amount))::HUGEINT
        // nullif(100 * sum(sum(amount)) OVER (), 0)::HUGEINT * 0.001,
        2
    )::DECIMAL(10, 2) AS gmv_share_pct
FROM outcomes
GROUP BY outcome
