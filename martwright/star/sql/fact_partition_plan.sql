WITH RECURSIVE dated AS (
    SELECT order_dt FROM ce_orders WHERE order_dt <> DATE '1900-01-01'
), starts (start_dt) AS (
    SELECT min(order_dt) FROM dated HAVING count(*) > 0
    UNION ALL
    SELECT (start_dt + INTERVAL 3 MONTH)::DATE FROM starts
    WHERE start_dt + INTERVAL 3 MONTH <= (SELECT max(order_dt) FROM dated)
)
SELECT printf('fct_orders_%04d_b%03d', year(start_dt), month(start_dt)) AS partition_name,
       start_dt, (start_dt + INTERVAL 3 MONTH)::DATE AS end_dt, count(order_dt) AS order_count
FROM starts LEFT JOIN dated ON order_dt >= start_dt AND order_dt < start_dt + INTERVAL 3 MONTH
GROUP BY start_dt
