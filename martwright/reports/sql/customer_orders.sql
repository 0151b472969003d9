-- The calendar's orders with the code of their customer, if they have one.
SELECT o.order_dt, c.customers_src_id
FROM ce_orders o
LEFT JOIN ${first_payments} p ON p.order_id = o.order_id
LEFT JOIN ce_customers c ON c.cust_id = p.cust_id AND c.cust_id <> -1
WHERE year(order_dt) BETWEEN 2022 AND 2025
