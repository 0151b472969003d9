SELECT DISTINCT ON (payments_src_id) payments_src_id, payment_type,
       (price_each::DECIMAL(22, 2) * quantity)::DECIMAL(28, 2) AS amount,
       p.source_system, p.source_entity,
       if(p.insert_dt < '2024-01-01', '2024-01-01', '2026-01-02')::TIMESTAMP AS insert_dt
FROM ce_payments p JOIN ce_orders USING (order_id) JOIN ce_products_scd USING (prod_id)
WHERE payment_id <> -1 AND payments_src_id <> 'n.a.'
ORDER BY payments_src_id, p.insert_dt >= '2024-01-01', payment_id
