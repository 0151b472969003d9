WITH staged AS (
    SELECT DISTINCT ON (ordernumber, source_system) ordernumber AS orders_src_id, source_system,
           coalesce(order_dt, DATE '1900-01-01') AS day, coalesce(quantity, -1) AS units,
           coalesce(status, 'n.a') AS progress
    FROM ${staged_rows}
    WHERE ordernumber IS NOT NULL
    ORDER BY ordernumber, source_system, refresh_dt DESC, day, units, progress
), stored AS (
    SELECT DISTINCT ON (orders_src_id, source_system) * FROM ce_orders WHERE order_id <> -1
    ORDER BY orders_src_id, source_system, order_id
)
SELECT source_system, date_trunc('month', coalesce(order_dt, day))::DATE AS order_month,
       CASE WHEN order_id IS NULL THEN 'staged_only' WHEN day IS NULL THEN 'stored_only'
            WHEN day = order_dt AND units = quantity AND progress = order_status THEN 'equal'
            ELSE 'different' END AS state,
       count(*) AS order_count, coalesce(sum(units), 0)::BIGINT AS staged_quantity,
       coalesce(sum(quantity), 0)::BIGINT AS stored_quantity
FROM staged FULL JOIN stored USING (orders_src_id, source_system)
GROUP BY ALL
