WITH fields AS (
    SELECT 'company' AS feed, *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(* EXCLUDE (refresh_dt))), [])
                   FROM src_company_sales)
          ON COLUMNS(*) INTO NAME column_name VALUE texts)
    UNION ALL
    SELECT 'individual', *
    FROM (UNPIVOT (SELECT coalesce(list(COLUMNS(* EXCLUDE (refresh_dt))), [])
                   FROM src_individual_sales)
          ON COLUMNS(*) INTO NAME column_name VALUE texts)
), limited AS (
    SELECT *, CASE
        WHEN column_name IN ('ordernumber', 'status', 'customertype', 'discount_code',
                             'payment_code', 'payment_method') THEN 20
        WHEN column_name = 'address' THEN 100
        WHEN column_name IN ('product_group', 'product_group_code', 'productcode', 'customername',
                             'customer_name', 'customer_surname', 'customercode', 'postalcode',
                             'city', 'country') THEN 50
        END AS length_limit
    FROM fields
)
SELECT feed, column_name, length_limit,
       len([t FOR t IN texts IF t IS NULL]) AS null_rows,
       len([t FOR t IN texts IF t = '']) AS empty_rows,
       len([t FOR t IN texts IF length(t) > length_limit]) AS too_long_rows,
       list_max([length(t) FOR t IN texts])::INT AS max_length
FROM limited
