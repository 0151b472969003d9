WITH days AS (
    SELECT unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 DAY))::DATE AS day
)
SELECT day AS order_dt, count(*) FILTER (o.order_dt = day) AS order_count,
       count(DISTINCT customers_src_id) FILTER (o.order_dt = day) AS customers,
       count(DISTINCT customers_src_id) AS customers_28d
FROM days LEFT JOIN ${customer_orders} o ON o.order_dt BETWEEN day - 27 AND day
GROUP BY day
