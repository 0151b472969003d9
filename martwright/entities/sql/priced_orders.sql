-- The calendar's orders at the version that they point at.
SELECT o.*, p.products_src_id, p.prod_category_id, p.price_each, p.cost_each,
       coalesce(c.prod_category, 'N.A.') AS prod_category,
       year(order_dt) || '_Q' || quarter(order_dt) AS order_period,
       p.price_each::DECIMAL(22, 2) * quantity AS gross,
       p.cost_each::DECIMAL(22, 2) * quantity AS cost
FROM ce_orders o
JOIN ce_products_scd p ON p.prod_id = o.prod_id
LEFT JOIN ce_product_categories c ON c.prod_category_id = p.prod_category_id
WHERE year(order_dt) BETWEEN 2022 AND 2025
