WITH links (table_name, column_name, children, parents) AS (
    SELECT 'ce_cities', 'country_id', list(country_id), (SELECT list(country_id) FROM ce_countries)
    FROM ce_cities
    UNION ALL SELECT 'ce_addresses', 'city_id', list(city_id), (SELECT list(city_id) FROM ce_cities)
    FROM ce_addresses
    UNION ALL SELECT 'ce_customers', 'address_id', list(address_id),
                     (SELECT list(address_id) FROM ce_addresses)
    FROM ce_customers
    UNION ALL SELECT 'ce_products_scd', 'prod_category_id', list(prod_category_id),
                     (SELECT list(prod_category_id) FROM ce_product_categories)
    FROM ce_products_scd
    UNION ALL SELECT 'ce_orders', 'prod_id', list(prod_id),
                     (SELECT list(prod_id) FROM ce_products_scd)
    FROM ce_orders
    UNION ALL SELECT 'ce_payments', 'order_id', list(order_id),
                     (SELECT list(order_id) FROM ce_orders)
    FROM ce_payments
    UNION ALL SELECT 'ce_payments', 'cust_id', list(cust_id),
                     (SELECT list(cust_id) FROM ce_customers)
    FROM ce_payments
    UNION ALL SELECT 'ce_payments', 'discount_id', list(discount_id),
                     (SELECT list(discount_id) FROM ce_discounts)
    FROM ce_payments
), uses AS (
    SELECT column_name, unnest(children) AS id FROM links
), targets AS (
    SELECT column_name, unnest(parents) AS id, true AS found FROM links
)
SELECT table_name, column_name, count(id) AS child_rows, count(*) FILTER (id = -1) AS default_refs,
       count(id) FILTER (found IS NULL) AS orphan_rows,
       count(DISTINCT id) FILTER (found IS NULL) AS orphan_keys, orphan_rows = 0 AS passed
FROM links LEFT JOIN uses USING (column_name) LEFT JOIN targets USING (column_name, id)
GROUP BY table_name, column_name
