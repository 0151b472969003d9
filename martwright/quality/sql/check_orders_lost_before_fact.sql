SELECT o.order_id, o.orders_src_id, o.order_dt, CASE
    WHEN o.order_id > min(o.order_id) OVER (PARTITION BY orders_src_id) THEN 'repeated_number'
    WHEN order_dt = DATE '1900-01-01' THEN 'no_date'
    WHEN year(order_dt) NOT BETWEEN 2022 AND 2025 THEN 'outside_calendar'
    WHEN p.payment_id IS NULL THEN 'no_payment'
    WHEN p.discount_id NOT IN (SELECT discount_id FROM ce_discounts) THEN 'no_discount'
    WHEN c.cust_id IS NULL THEN 'no_customer'
    WHEN c.customers_src_id NOT IN (SELECT customers_src_id FROM ${located_customers})
        THEN 'no_geography'
    WHEN v.prod_id IS NULL THEN 'no_product'
    WHEN v.products_src_id NOT IN (SELECT products_src_id FROM ${current_products})
        THEN 'no_active_version'
    END AS reason
FROM ce_orders o
LEFT JOIN ${first_payments} p ON p.order_id = o.order_id
LEFT JOIN ce_customers c ON c.cust_id = p.cust_id
LEFT JOIN ce_products_scd v ON v.prod_id = o.prod_id
QUALIFY o.order_id <> -1 AND reason IS NOT NULL
