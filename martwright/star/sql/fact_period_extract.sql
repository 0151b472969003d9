SELECT order_id, row_number() OVER (ORDER BY order_id) AS line_no, orders_src_id, order_dt,
       products_src_id, quantity, price_each, gross::DECIMAL(28, 2) AS gross_amount
FROM ${priced_orders}
WHERE order_period = '2023_Q1'
