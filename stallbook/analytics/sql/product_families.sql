WITH RECURSIVE linked AS (
    SELECT a.product_id, b.product_id AS partner
    FROM sales_fact AS a
    JOIN sales_fact AS b ON a.order_id = b.order_id AND a.product_id <> b.product_id
    GROUP BY ALL
    HAVING count(DISTINCT a.order_id) >= 2
),
reached (product_id, origin) AS (
    SELECT product_id, product_id FROM linked GROUP BY product_id HAVING product_id < min(partner)
    UNION
    SELECT partner, origin FROM reached JOIN linked USING (product_id) WHERE origin < partner
)
SELECT product_id, links, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT product_id, min(origin) AS group_id FROM reached GROUP BY ALL)
JOIN (SELECT product_id, count(*) AS links FROM linked GROUP BY ALL) USING (product_id)
