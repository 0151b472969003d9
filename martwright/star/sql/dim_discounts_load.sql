SELECT 'n.a.' AS discounts_src_id, 'n.a' AS discount_code, 0 AS discount_rate,
       'MANUAL' AS source_system, 'MANUAL' AS source_entity, TIMESTAMP '1900-01-01' AS insert_dt
UNION ALL (
    SELECT DISTINCT ON (discounts_src_id) discounts_src_id, discounts_src_id AS discount_code,
           discount_rate, source_system, source_entity,
           if(insert_dt < '2024-01-01', '2024-01-01', '2026-01-02')::TIMESTAMP AS loaded_at
    FROM ce_discounts
    WHERE discounts_src_id <> 'n.a.'
    ORDER BY discounts_src_id, loaded_at, discount_id
)
