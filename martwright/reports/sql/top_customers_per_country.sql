SELECT country,
       (row_number() OVER (PARTITION BY country ORDER BY sum(net) DESC, customers_src_id))::INT
           AS place,
       customers_src_id, count(*) AS order_count, sum(net) AS net_amount,
       sum(net) / nullif(sum(sum(net)) OVER (PARTITION BY country), 0) AS share
FROM ${sales} JOIN ${located_customers} USING (cust_id)
GROUP BY country, customers_src_id
QUALIFY place <= 10
