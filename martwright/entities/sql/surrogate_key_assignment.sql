WITH numbers AS (
    SELECT ordernumber,
           (SELECT min(order_id) FROM ce_orders WHERE orders_src_id = ordernumber) AS id
    FROM (SELECT DISTINCT ordernumber FROM ${staged_rows} WHERE ordernumber IS NOT NULL)
)
SELECT ordernumber,
       coalesce(id, (SELECT greatest(max(order_id), 0) FROM ce_orders)
                    + row_number() OVER (PARTITION BY id IS NULL ORDER BY ordernumber)) AS order_id,
       id IS NULL AS is_new
FROM numbers
