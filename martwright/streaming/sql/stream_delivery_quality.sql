WITH judged AS (
    SELECT *, productcode IN (SELECT products_src_id FROM ce_products_scd) AS known_product,
           customercode IN (SELECT customers_src_id FROM ce_customers) AS known_customer
    FROM ${staged_rows}
)
SELECT feed, refresh_dt::DATE AS delivery_dt, count(*) AS row_count,
       count(*) FILTER (ordernumber IS NULL OR productcode IS NULL OR customercode IS NULL)
           AS null_key_rows,
       count(*) FILTER (bad_quantity OR bad_price OR bad_cost OR bad_date OR bad_rate)
           AS unreadable_rows,
       count(productcode) FILTER (NOT known_product) AS new_product_rows,
       count(customercode) FILTER (NOT known_customer) AS new_customer_rows,
       unreadable_rows * 200 > row_count AS alert
FROM judged GROUP BY feed, delivery_dt
