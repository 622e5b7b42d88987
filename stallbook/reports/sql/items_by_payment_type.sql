SELECT ifnull(nullif(trim(payment_type, ' '), ''), 'unknown') AS payment_type, count(*) AS rows_cnt
FROM sold_items
GROUP BY ALL
ORDER BY rows_cnt DESC, payment_type
