WITH valid AS (
    SELECT DISTINCT ON (moment, products_src_id) *
    FROM range(TIMESTAMP '2022-01-01', TIMESTAMP '2026-01-01', INTERVAL 3 MONTH) quarters (moment)
    JOIN ce_products_scd ON insert_dt <= moment AND end_dt > moment AND prod_id <> -1
    ORDER BY moment, products_src_id, insert_dt DESC, prod_id DESC
)
SELECT moment::DATE AS snapshot_dt, coalesce(c.prod_category, 'N.A.') AS prod_category,
       count(*) AS products, min(price_each) AS min_price, max(price_each) AS max_price,
       avg(price_each) AS mean_price, count(*) FILTER (price_each < cost_each) AS below_cost
FROM valid LEFT JOIN ce_product_categories c USING (prod_category_id)
GROUP BY ALL
