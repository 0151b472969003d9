SELECT customercode,
       coalesce(any_value(customer_surname ORDER BY refresh_dt DESC, customer_surname), 'n.a')
           AS cust_last_name,
       max(refresh_dt) FILTER (customer_surname IS NOT NULL) AS surname_dt,
       min(refresh_dt) AS first_seen_dt, max(refresh_dt) AS last_seen_dt
FROM src_individual_sales
WHERE customercode IS NOT NULL
GROUP BY customercode
