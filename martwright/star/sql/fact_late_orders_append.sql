SELECT year(order_dt) || '_Q' || quarter(order_dt) AS order_period,
       count(*) FILTER (insert_dt < '2024-07-01') AS rows_before,
       count(*) FILTER (insert_dt >= '2024-07-01') AS rows_added,
       count(*) AS rows_after, min(order_dt) AS first_dt, max(order_dt) AS last_dt
FROM ce_orders
WHERE year(order_dt) BETWEEN 2022 AND 2025
GROUP BY order_period
