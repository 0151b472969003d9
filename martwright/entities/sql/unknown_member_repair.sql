WITH candidates AS (
    SELECT DISTINCT ON (customercode) customercode, address_id AS found_id
    FROM ${staged_rows} s JOIN ce_addresses ON addresses_src_id = postalcode AND address_id <> -1
    ORDER BY customercode, refresh_dt DESC, address_id
)
SELECT cust_id, customers_src_id, found_id IS NOT NULL AS repaired,
       coalesce(found_id, -1) AS address_id,
       if(found_id IS NULL, update_dt, ${load_time}) AS update_dt
FROM ce_customers LEFT JOIN candidates ON customercode = customers_src_id
WHERE cust_id <> -1 AND address_id = -1
