WITH offers AS (
    SELECT DISTINCT ON (productcode, refresh_dt) productcode, refresh_dt,
           coalesce(product_group, 'n.a.') AS kind, coalesce(price, 0)::DECIMAL(10, 2) AS new_price,
           coalesce(cost, 0)::DECIMAL(10, 2) AS new_cost
    FROM ${staged_rows}
    WHERE productcode IS NOT NULL AND NOT bad_price AND NOT bad_cost
    ORDER BY productcode, refresh_dt, feed, new_price DESC, new_cost DESC, kind
), openings AS (
    SELECT * FROM offers
    QUALIFY (kind, new_price, new_cost) IS DISTINCT FROM
            lag((kind, new_price, new_cost)) OVER (PARTITION BY productcode ORDER BY refresh_dt)
)
SELECT productcode, refresh_dt AS insert_dt, kind AS product_group, new_price AS price_each,
       new_cost AS cost_each, if(lead(refresh_dt) OVER history IS NULL, 'Y', 'N') AS is_active,
       lead(refresh_dt, 1, TIMESTAMP '9999-12-31') OVER history AS end_dt
FROM openings
WINDOW history AS (PARTITION BY productcode ORDER BY refresh_dt)
