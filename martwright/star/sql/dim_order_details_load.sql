SELECT 'n.a.' AS orders_src_id, 'n.a.' AS order_status, 'MANUAL' AS source_system,
       'MANUAL' AS source_entity, TIMESTAMP '1900-01-01' AS insert_dt
UNION ALL (
    SELECT DISTINCT ON (orders_src_id) orders_src_id, order_status, source_system, source_entity,
           if(insert_dt < '2024-01-01', '2024-01-01', '2026-01-02')::TIMESTAMP AS loaded_at
    FROM ce_orders
    WHERE orders_src_id <> 'n.a.'
    ORDER BY orders_src_id, loaded_at, order_id
)
