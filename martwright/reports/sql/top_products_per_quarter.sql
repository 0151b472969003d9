SELECT order_period, prod_category,
       (row_number() OVER (PARTITION BY order_period, prod_category
                           ORDER BY sum(gross) DESC, products_src_id))::INT AS place,
       products_src_id, sum(quantity)::BIGINT AS units, sum(gross) AS gross_amount
FROM ${priced_orders}
WHERE prod_id <> -1
GROUP BY order_period, prod_category, products_src_id
QUALIFY place <= 10
