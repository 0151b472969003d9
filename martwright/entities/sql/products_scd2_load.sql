WITH speakers AS (
    SELECT DISTINCT ON (productcode) productcode, product_group, source_system,
           coalesce(price, 0)::DECIMAL(10, 2) AS new_price,
           coalesce(cost, 0)::DECIMAL(10, 2) AS new_cost
    FROM ${staged_rows}
    WHERE productcode IS NOT NULL AND NOT bad_price AND NOT bad_cost
    ORDER BY productcode, feed, refresh_dt DESC, new_price DESC, new_cost DESC, product_group
), offers AS (
    SELECT *, (SELECT coalesce(min(prod_category_id), -1) FROM ce_product_categories
               WHERE prod_category = product_group) AS new_category
    FROM speakers
), active AS (
    SELECT p.*, price_each <> new_price OR cost_each <> new_cost
                OR prod_category_id <> new_category AS closes
    FROM ce_products_scd p JOIN offers ON productcode = products_src_id
    WHERE is_active = 'Y'
)
SELECT products_src_id, 'close' AS action, prod_id AS stored_prod_id, prod_category_id, price_each,
       cost_each, source_system, insert_dt, update_dt, 'N' AS is_active, ${load_time} AS end_dt
FROM active WHERE closes
UNION ALL
SELECT productcode, 'open', 0, new_category, new_price, new_cost, source_system, ${load_time},
       ${load_time}, 'Y', TIMESTAMP '9999-12-31'
FROM offers WHERE productcode NOT IN (SELECT products_src_id FROM active WHERE NOT closes)
