WITH stored (table_name, ids) AS (
    SELECT 'ce_countries', list(country_id) FROM ce_countries
    UNION ALL SELECT 'ce_cities', list(city_id) FROM ce_cities
    UNION ALL SELECT 'ce_addresses', list(address_id) FROM ce_addresses
    UNION ALL SELECT 'ce_product_categories', list(prod_category_id) FROM ce_product_categories
    UNION ALL SELECT 'ce_products_scd', list(prod_id) FROM ce_products_scd
    UNION ALL SELECT 'ce_orders', list(order_id) FROM ce_orders
    UNION ALL SELECT 'ce_discounts', list(discount_id) FROM ce_discounts
    UNION ALL SELECT 'ce_customers', list(cust_id) FROM ce_customers
    UNION ALL SELECT 'ce_payments', list(payment_id) FROM ce_payments
)
SELECT false AS with_drop, table_name, list_unique(list_append(ids, -1))::BIGINT AS row_count,
       1::BIGINT AS default_rows, greatest(list_max(ids) + 1, 1) AS next_id
FROM stored
UNION ALL
SELECT true, table_name, 1, 1, 1 FROM stored
