WITH loaded (table_name, members) AS (
    SELECT 'dim_customers', count(*) FROM ${dim_customers_load}
    UNION ALL SELECT 'dim_products_scd', count(*) FROM ${current_products}
              WHERE products_src_id <> 'n.a.'
    UNION ALL SELECT 'dim_discounts', count(*) - 1 FROM ${dim_discounts_load}
    UNION ALL SELECT 'dim_order_details', count(*) - 1 FROM ${dim_order_details_load}
    UNION ALL SELECT 'dim_payments', count(*) FROM ${dim_payments_load}
    UNION ALL SELECT 'dim_dates', DATE '2026-01-01' - DATE '2022-01-01'
    UNION ALL SELECT 'fct_orders', count(*) FROM ${fct_orders_load}
), described AS (
    SELECT unnest([false, true]) AS with_drop, *, (table_name LIKE 'dim%')::BIGINT AS default_rows
    FROM loaded
)
SELECT with_drop, table_name, if(with_drop, 0, members) + default_rows AS row_count, default_rows
FROM described
