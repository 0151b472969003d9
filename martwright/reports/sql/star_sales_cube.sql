WITH facts AS (
    SELECT f.*, year(order_dt)::VARCHAR AS y,
           if(products_src_id = 'n.a.', 'n.a.', coalesce(g.prod_category, 'N.A.')) AS g,
           coalesce(c.country, 'n.a.') AS c
    FROM ${fct_orders_load} f
    JOIN ${current_products} v USING (products_src_id)
    LEFT JOIN ce_product_categories g USING (prod_category_id)
    LEFT JOIN ${dim_customers_load} c USING (customers_src_id)
)
SELECT grouping(y, g, c)::INT AS summed_over, coalesce(y, 'ALL') AS order_year,
       coalesce(g, 'ALL') AS prod_category, coalesce(c, 'ALL') AS country, count(*) AS order_count,
       count(DISTINCT customers_src_id) AS customers, sum(gross_amount) AS gross_amount,
       sum(net_amount) AS net_amount,
       sum(net_amount) - sum(cost_each::DECIMAL(22, 2) * quantity) AS margin
FROM facts GROUP BY CUBE (y, g, c) HAVING count(*) > 0
