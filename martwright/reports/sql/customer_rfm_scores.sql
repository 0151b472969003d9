WITH customers AS (
    SELECT customers_src_id, max(order_dt) AS last_order_dt, count(*) AS order_count,
           sum(net) AS net_amount
    FROM ${sales} JOIN ce_customers USING (cust_id)
    WHERE cust_id <> -1
    GROUP BY customers_src_id
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY last_order_dt) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY order_count) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_amount) - 1) // count(*) OVER ())::INT AS m_score
FROM customers
