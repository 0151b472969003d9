WITH stored (table_name, code, source_entity) AS (
    SELECT 'ce_customers', customers_src_id, source_entity FROM ce_customers
    UNION ALL SELECT 'ce_countries', countries_src_id, source_entity FROM ce_countries
    UNION ALL SELECT 'ce_cities', cities_src_id, source_entity FROM ce_cities
    UNION ALL SELECT 'ce_addresses', addresses_src_id, source_entity FROM ce_addresses
    UNION ALL SELECT 'ce_products_scd', products_src_id, source_entity FROM ce_products_scd
    UNION ALL SELECT 'ce_product_categories', product_categories_src_id, source_entity
              FROM ce_product_categories
    UNION ALL SELECT 'ce_orders', orders_src_id, source_entity FROM ce_orders
    UNION ALL SELECT 'ce_discounts', discounts_src_id, source_entity FROM ce_discounts
), checks AS (
    SELECT table_name, unnest(['company', 'individual']) AS feed, n
    FROM unnest(['ce_customers', 'ce_countries', 'ce_cities', 'ce_addresses', 'ce_products_scd',
                 'ce_product_categories', 'ce_orders', 'ce_discounts'])
         WITH ORDINALITY t (table_name, n)
), staged AS (
    SELECT table_name, c.feed, refresh_dt,
           [customercode, country, city, postalcode, productcode, product_group_code, ordernumber,
            discount_code][n] AS code
    FROM checks c LEFT JOIN ${staged_rows} s ON s.feed = c.feed
), known AS (
    SELECT DISTINCT table_name, code, true AS found FROM stored
    WHERE source_entity IN ('SRC_COMPANY_SALES', 'SRC_INDIVIDUAL_SALES')
)
SELECT table_name, feed, count(DISTINCT code) AS staged_keys,
       count(DISTINCT code) FILTER (found IS NULL) AS missing_keys,
       count(refresh_dt) - count(code) AS null_rows, missing_keys = 0 AS passed
FROM staged LEFT JOIN known USING (table_name, code)
GROUP BY table_name, feed
