WITH rates AS (
    SELECT discounts_src_id,
           if(discounts_src_id = 'n.a.', 0, arg_min(discount_rate, discount_id)) AS rate
    FROM ce_discounts GROUP BY discounts_src_id
)
SELECT o.orders_src_id, o.order_dt, year(order_dt) || '_Q' || quarter(order_dt) AS order_period,
       v.products_src_id, c.customers_src_id, p.payments_src_id, d.discounts_src_id, o.quantity,
       v.price_each, v.cost_each, rate AS discount_rate,
       (v.price_each::DECIMAL(22, 2) * quantity)::DECIMAL(28, 2) AS gross_amount,
       round(gross_amount * (100 - rate::BIGINT) * 0.01, 2)::DECIMAL(28, 2) AS net_amount,
       o.source_system
FROM (SELECT DISTINCT ON (orders_src_id) * FROM ce_orders ORDER BY orders_src_id, order_id) o
JOIN ${first_payments} p ON p.order_id = o.order_id
JOIN ce_discounts d ON d.discount_id = p.discount_id
JOIN rates r ON r.discounts_src_id = d.discounts_src_id
JOIN ce_customers c ON c.cust_id = p.cust_id
JOIN ce_products_scd sold ON sold.prod_id = o.prod_id
JOIN ${current_products} v ON v.products_src_id = sold.products_src_id
WHERE year(order_dt) BETWEEN 2022 AND 2025
  AND c.customers_src_id IN (SELECT customers_src_id FROM ${located_customers})
