SELECT
    review_score,
    count(*) AS cnt,
    round(100000 * count(*) // sum(count(*)) OVER () * 0.001, 2)::DECIMAL(10, 2) AS pct
FROM sold_items
GROUP BY review_score
HAVING review_score IS NOT NULL
ORDER BY review_score
