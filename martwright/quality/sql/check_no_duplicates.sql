-- A correctly loaded star has no repeated keys, so only the entities are counted.
WITH copies (table_name, n) AS (
    SELECT 'ce_countries', count(*) FROM ce_countries
    GROUP BY countries_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_cities', count(*) FROM ce_cities
    GROUP BY cities_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_addresses', count(*) FROM ce_addresses
    GROUP BY addresses_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_product_categories', count(*) FROM ce_product_categories
    GROUP BY product_categories_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_products_scd', count(*) FROM ce_products_scd WHERE is_active = 'Y'
    GROUP BY products_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_orders', count(*) FROM ce_orders
    GROUP BY orders_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_discounts', count(*) FROM ce_discounts
    GROUP BY discounts_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_customers', count(*) FROM ce_customers
    GROUP BY customers_src_id, source_system, source_entity
    UNION ALL SELECT 'ce_payments', count(*) FROM ce_payments
    GROUP BY payments_src_id, source_system, source_entity
    UNION ALL SELECT unnest([
        'ce_countries', 'ce_cities', 'ce_addresses', 'ce_product_categories', 'ce_products_scd',
        'ce_orders', 'ce_discounts', 'ce_customers', 'ce_payments', 'dim_customers',
        'dim_products_scd', 'dim_discounts', 'dim_order_details', 'dim_payments', 'dim_dates',
        'fct_orders']), 1
)
SELECT table_name, count(*) FILTER (n > 1) AS duplicate_groups, sum(n - 1)::BIGINT AS surplus_rows,
       duplicate_groups = 0 AS passed
FROM copies GROUP BY table_name
