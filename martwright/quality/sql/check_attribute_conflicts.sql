WITH counts AS (
    SELECT key_column, key_value, attribute, count(*) AS n
    FROM ${staged_rows} s,
         LATERAL (VALUES ('city', s.city, s.country),
                         ('postalcode', s.postalcode, s.city),
                         ('product_group', s.product_group, s.product_group_code),
                         ('productcode', s.productcode, s.product_group),
                         ('customercode', s.customercode, s.postalcode)
         ) pairs (key_column, key_value, attribute)
    WHERE key_value IS NOT NULL AND attribute IS NOT NULL
    GROUP BY ALL
)
SELECT key_column, key_value, count(*) AS variants, sum(n)::BIGINT AS staged_rows,
       first(attribute ORDER BY n DESC, attribute) AS top_value, max(n) AS top_rows
FROM counts GROUP BY key_column, key_value HAVING variants > 1
