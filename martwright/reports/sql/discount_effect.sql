SELECT year(order_dt)::INT AS order_year, discount_code, count(*) AS order_count,
       sum(quantity)::BIGINT AS units, sum(gross) AS gross_amount, sum(net) AS net_amount,
       sum(gross) - sum(net) AS discount_amount, sum(net) - sum(cost) AS margin,
       count(*) FILTER (quantity > 0 AND net < cost) AS loss_orders
FROM ${sales}
GROUP BY order_year, discount_code
