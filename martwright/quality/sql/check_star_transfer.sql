-- Which entity codes a first load of the star leaves out.
WITH codes (table_name, code, loaded) AS (
    SELECT 'dim_customers', customers_src_id,
           customers_src_id IN (SELECT customers_src_id FROM ${dim_customers_load})
    FROM ce_customers WHERE cust_id <> -1
    UNION SELECT 'dim_products_scd', products_src_id,
                 products_src_id IN (SELECT products_src_id FROM ${current_products})
    FROM ce_products_scd WHERE prod_id <> -1
    UNION SELECT 'dim_discounts', discounts_src_id, true FROM ce_discounts WHERE discount_id <> -1
    UNION SELECT 'dim_order_details', orders_src_id, true FROM ce_orders WHERE order_id <> -1
    UNION SELECT 'dim_payments', payments_src_id,
                 payments_src_id IN (SELECT payments_src_id FROM ${dim_payments_load})
    FROM ce_payments WHERE payment_id <> -1
    UNION SELECT 'fct_orders', orders_src_id,
                 orders_src_id IN (SELECT orders_src_id FROM ${fct_orders_load})
    FROM ce_orders WHERE order_id <> -1
    UNION SELECT unnest(['dim_customers', 'dim_products_scd', 'dim_discounts', 'dim_order_details',
                         'dim_payments', 'fct_orders']), 'n.a.', true
)
SELECT table_name, count(*) FILTER (code <> 'n.a.') AS entity_keys,
       count(*) FILTER (code <> 'n.a.' AND NOT loaded) AS missing_keys, missing_keys = 0 AS passed
FROM codes GROUP BY table_name
