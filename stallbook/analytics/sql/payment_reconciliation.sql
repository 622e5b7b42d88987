WITH charges AS (
    SELECT order_id, count(*) AS n, ifnull(sum(price), 0) + ifnull(sum(freight_value), 0) AS amount
    FROM staged_items
    GROUP BY ALL
),
receipts AS (
    SELECT order_id, count(*) AS n, sum(payment_value) AS amount FROM staged_payments GROUP BY ALL
)
SELECT
    order_id,
    ifnull(charges.n, 0) AS items_cnt,
    ifnull(receipts.n, 0) AS payments_cnt,
    ifnull(charges.amount, 0)::DECIMAL(18, 2) AS billed,
    ifnull(receipts.amount, 0)::DECIMAL(18, 2) AS paid,
    (paid - billed)::DECIMAL(18, 2) AS difference,
    CASE
        WHEN items_cnt = 0 THEN 'no_items'
        WHEN payments_cnt = 0 THEN 'no_payment'
        ELSE ['underpaid', 'matched', 'overpaid'][sign(difference) + 2]
    END AS outcome
FROM staged_orders
LEFT JOIN charges USING (order_id)
LEFT JOIN receipts USING (order_id)
