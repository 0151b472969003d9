WITH versions AS (
    SELECT DISTINCT ON (products_src_id, insert_dt) * FROM ce_products_scd
    WHERE products_src_id <> 'n.a.'
    ORDER BY products_src_id, insert_dt, prod_id DESC
), openings AS (
    SELECT * FROM versions
    QUALIFY [price_each, cost_each] IS DISTINCT FROM
            lag([price_each, cost_each]) OVER (PARTITION BY products_src_id ORDER BY insert_dt)
)
SELECT products_src_id, o.insert_dt, coalesce(prod_category, 'N.A.') AS prod_category, price_each,
       cost_each, if(lead(o.insert_dt) OVER history IS NULL, 'Y', 'N') AS is_active,
       lead(o.insert_dt, 1, TIMESTAMP '9999-12-31') OVER history AS end_dt
FROM openings o LEFT JOIN ce_product_categories USING (prod_category_id)
WINDOW history AS (PARTITION BY products_src_id ORDER BY o.insert_dt)
