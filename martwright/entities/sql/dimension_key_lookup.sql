SELECT feed, ordernumber, refresh_dt,
       coalesce((SELECT prod_id FROM ${current_products} WHERE products_src_id = productcode), -1)
           AS prod_id,
       (SELECT coalesce(min(cust_id), -1) FROM ce_customers WHERE customers_src_id = customercode)
           AS cust_id,
       (SELECT coalesce(min(address_id), -1) FROM ce_addresses WHERE addresses_src_id = postalcode)
           AS address_id,
       (SELECT coalesce(min(discount_id), -1) FROM ce_discounts
        WHERE discounts_src_id = discount_code) AS discount_id
FROM ${staged_rows}
