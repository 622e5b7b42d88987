WITH places AS (
    SELECT
        geolocation_zip_code_prefix AS prefix,
        radians(list_sort(list(geolocation_lat))[(count(*) + 1) // 2]::DOUBLE) AS lat,
        radians(list_sort(list(geolocation_lng))[(count(*) + 1) // 2]::DOUBLE) AS lng
    FROM raw_geolocation
    WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
    GROUP BY ALL
),
shipments AS (
    SELECT
        freight_value,
        delivered_customer_ts::DATE - order_purchase_ts::DATE AS days,
        2 * 6371 * asin(sqrt(
            sin((b.lat - a.lat) / 2) ** 2 + cos(a.lat) * cos(b.lat) * sin((b.lng - a.lng) / 2) ** 2
        )) AS km
    FROM sales_fact
    JOIN staged_sellers USING (seller_id)
    JOIN staged_customers USING (customer_id)
    LEFT JOIN places AS a ON a.prefix = seller_zip_code_prefix
    LEFT JOIN places AS b ON b.prefix = customer_zip_code_prefix
)
SELECT
    (floor(km / 250) * 250)::INT AS band_km,
    count(*) AS items_cnt,
    round((1000 * sum(freight_value))::HUGEINT // count(freight_value) * 0.001, 2)::DECIMAL(18, 2)
        AS avg_freight,
    round(1000 * sum(days) // count(days) * 0.001, 2)::DECIMAL(10, 2) AS avg_days_to_deliver
FROM shipments
GROUP BY ALL
