SELECT DISTINCT ON (customers_src_id) customers_src_id, cust_first_name, cust_last_name,
       cust_company_name, cust_type, address_id, address, postal_code, city_id, city, country_id,
       country, source_system, source_entity, ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM ${located_customers}
WHERE customers_src_id <> 'n.a.'
ORDER BY customers_src_id, cust_id
