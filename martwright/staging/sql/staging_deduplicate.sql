SELECT DISTINCT ON (ordernumber) *, count(*) OVER (PARTITION BY ordernumber) - 1 AS removed_rows
FROM src_individual_sales
WHERE ordernumber IS NOT NULL
ORDER BY ordernumber, refresh_dt DESC, quantityordered, price_each, cogs_each, total_sales,
         orderdate, status, qtr, "month", "year", product_group, product_group_code, productcode,
         customer_name, customer_surname, customercode, customertype, postalcode, address, city,
         country, discount_code, discount_rate, payment_code, payment_method
