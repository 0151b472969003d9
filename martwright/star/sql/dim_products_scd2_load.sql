WITH versions AS (
    SELECT p.*, coalesce(c.prod_category, 'N.A.') AS prod_category
    FROM ce_products_scd p LEFT JOIN ce_product_categories c USING (prod_category_id)
    WHERE products_src_id <> 'n.a.'
), earlier AS (
    SELECT DISTINCT ON (products_src_id) * FROM versions
    WHERE insert_dt < TIMESTAMP '2024-01-01' AND end_dt >= TIMESTAMP '2024-01-01'
    ORDER BY products_src_id, update_dt DESC, prod_id DESC
), repriced AS (
    SELECT * FROM (
        SELECT DISTINCT ON (products_src_id) * FROM versions WHERE is_active = 'Y'
        ORDER BY products_src_id, update_dt DESC, prod_id DESC
    ) ANTI JOIN earlier USING (products_src_id, price_each, cost_each)
)
SELECT products_src_id, TIMESTAMP '2024-01-01' AS insert_dt, prod_category_id, prod_category,
       price_each, cost_each, source_system, if(closed, 'N', 'Y') AS is_active,
       if(closed, TIMESTAMP '2026-01-02', TIMESTAMP '9999-12-31') AS end_dt
FROM (SELECT *, products_src_id IN (SELECT products_src_id FROM repriced) AS closed FROM earlier)
UNION ALL
SELECT products_src_id, TIMESTAMP '2026-01-02', prod_category_id, prod_category, price_each,
       cost_each, source_system, 'Y', TIMESTAMP '9999-12-31'
FROM repriced
