WITH speakers AS (
    SELECT DISTINCT ON (ordernumber) ordernumber, productcode, source_system,
           coalesce(order_dt, DATE '1900-01-01') AS day, coalesce(quantity, -1) AS units,
           coalesce(status, 'n.a') AS state
    FROM ${staged_rows}
    WHERE ordernumber IS NOT NULL AND NOT bad_quantity AND NOT bad_date
    ORDER BY ordernumber, feed, refresh_dt, productcode, day, units, state
), offers AS (
    SELECT s.*, v.prod_id AS version_id, v.update_dt AS version_dt
    FROM speakers s LEFT JOIN ${current_products} v ON v.products_src_id = s.productcode
)
SELECT ordernumber AS orders_src_id, 'insert' AS action, 0::BIGINT AS stored_order_id,
       coalesce(version_id, -1) AS prod_id, units AS quantity, day AS order_dt,
       state AS order_status, source_system, ${load_time} AS update_dt
FROM offers WHERE ordernumber NOT IN (SELECT orders_src_id FROM ce_orders)
UNION ALL
SELECT orders_src_id, 'update', order_id, version_id, quantity, order_dt, order_status,
       o.source_system, ${load_time}
FROM ce_orders o JOIN offers ON ordernumber = orders_src_id
WHERE version_id <> prod_id AND version_dt > update_dt
