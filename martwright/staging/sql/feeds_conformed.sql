SELECT source_system, source_entity, ordernumber, productcode, customercode,
       coalesce(customer_name, 'n.a') AS cust_first_name,
       coalesce(customer_surname, 'n.a') AS cust_last_name,
       coalesce(customername, 'n.a') AS cust_company_name,
       quantity, price AS price_each, cost AS cost_each, order_dt, discount_code,
       rate AS discount_rate, refresh_dt
FROM ${staged_rows}
