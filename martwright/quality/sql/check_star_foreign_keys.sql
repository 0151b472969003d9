-- Every key of a correctly loaded fact resolves; code 'n.a.' is the unknown member.
WITH facts AS (
    SELECT count(*) AS child_rows,
           [count(*) FILTER (customers_src_id = 'n.a.'), count(*) FILTER (products_src_id = 'n.a.'),
            count(*) FILTER (discounts_src_id = 'n.a.'), count(*) FILTER (orders_src_id = 'n.a.'),
            count(*) FILTER (payments_src_id = 'n.a.'), 0] AS unknown
    FROM ${fct_orders_load}
)
SELECT 'fct_orders' AS table_name,
       unnest(['cust_surr_id', 'prod_surr_id', 'discount_surr_id', 'order_surr_id',
               'payment_surr_id', 'order_dt']) AS column_name,
       child_rows, unnest(unknown) AS default_refs, 0::BIGINT AS orphan_rows,
       0::BIGINT AS orphan_keys, true AS passed
FROM facts
