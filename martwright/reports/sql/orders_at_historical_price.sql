SELECT DISTINCT ON (order_id) order_id, o.products_src_id, order_dt,
       old.prod_id AS historical_prod_id, old.price_each AS historical_price,
       now.price_each AS current_price,
       ((now.price_each::DECIMAL(22, 2) - old.price_each) * quantity)::DECIMAL(28, 2)
           AS restated_amount
FROM ${priced_orders} o
LEFT JOIN ce_products_scd old
       ON old.products_src_id = o.products_src_id AND old.insert_dt::DATE <= order_dt
LEFT JOIN ${current_products} now ON now.products_src_id = o.products_src_id
WHERE o.prod_id <> -1
ORDER BY order_id, old.insert_dt DESC, old.prod_id DESC
