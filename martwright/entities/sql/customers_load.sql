WITH surnames AS (
    SELECT DISTINCT ON (customercode) customercode, customer_surname AS surname
    FROM src_individual_sales
    WHERE customer_surname IS NOT NULL
    ORDER BY customercode, refresh_dt DESC, surname
), speakers AS (
    SELECT DISTINCT ON (customercode) *
    FROM ${staged_rows}
    WHERE customercode IS NOT NULL
    ORDER BY customercode, feed, refresh_dt, postalcode, customertype,
             coalesce(customername, customer_name)
)
SELECT customercode AS customers_src_id, 'insert' AS action, 0::BIGINT AS stored_cust_id,
       coalesce(customer_name, 'n.a') AS cust_first_name,
       if(feed = 'company', 'n.a', coalesce(surname, 'n.a')) AS cust_last_name,
       coalesce(customername, 'n.a') AS cust_company_name,
       coalesce(customertype, 'n.a') AS cust_type,
       (SELECT coalesce(min(address_id), -1) FROM ce_addresses WHERE addresses_src_id = postalcode)
           AS address_id,
       source_system, ${load_time} AS update_dt
FROM speakers s LEFT JOIN surnames USING (customercode)
WHERE NOT EXISTS (
    SELECT 1 FROM ce_customers t
    WHERE t.customers_src_id = s.customercode
      AND t.source_system = s.source_system AND t.source_entity = s.source_entity)
UNION ALL
SELECT customers_src_id, 'update', cust_id, cust_first_name, surname, cust_company_name, cust_type,
       address_id, source_system, ${load_time}
FROM ce_customers JOIN surnames ON customercode = customers_src_id
WHERE source_system = 'SA_INDIVIDUAL_SALES' AND cust_last_name <> surname
