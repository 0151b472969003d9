SELECT *, order_count / sum(order_count) OVER (PARTITION BY order_year, source_system) AS share
FROM (
    SELECT year(order_dt)::INT AS order_year, o.source_system,
           coalesce(p.payment_type, 'n.a.') AS payment_type, count(*) AS order_count,
           count(*) FILTER (order_status = 'Cancelled') AS cancelled,
           count(*) FILTER (order_status = 'Returned') AS returned
    FROM ce_orders o LEFT JOIN ${first_payments} p USING (order_id)
    WHERE year(order_dt) BETWEEN 2022 AND 2025
    GROUP BY ALL
)
