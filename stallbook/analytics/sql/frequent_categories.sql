WITH RECURSIVE contents AS (
    SELECT DISTINCT order_id, category, count(DISTINCT order_id) OVER () AS baskets FROM sold_items
),
occurrences (order_id, members, baskets) AS (
    SELECT DISTINCT order_id, []::TEXT[], baskets FROM contents
    UNION ALL
    SELECT order_id, list_append(members, category) AS grown, contents.baskets
    FROM occurrences
    JOIN contents USING (order_id)
    WHERE len(members) = 0 OR category > members[-1]
    QUALIFY 1000 * count(*) OVER (PARTITION BY grown) >= greatest(5000, contents.baskets)
)
SELECT
    array_to_string(members, '|') AS categories,
    len(members)::INT AS set_size,
    count(*) AS orders,
    round(100000 * count(*) // baskets * 0.001, 2)::DECIMAL(10, 2) AS support_pct
FROM occurrences
WHERE len(members) > 0
GROUP BY members, baskets
