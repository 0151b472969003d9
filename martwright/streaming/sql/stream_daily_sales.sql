SELECT feed, order_dt, count(*) AS order_rows, sum(quantity)::BIGINT AS units,
       sum(price::DECIMAL(22, 2) * quantity) AS gross_amount,
       count(*) FILTER (refresh_dt::DATE - order_dt > 45) AS late_rows
FROM (SELECT DISTINCT * FROM ${staged_rows})
WHERE order_dt IS NOT NULL AND quantity IS NOT NULL AND price IS NOT NULL
GROUP BY feed, order_dt
