WITH years AS (
    SELECT least(min(year(order_dt)), 2022) AS first, greatest(max(year(order_dt)), 2025) AS last
    FROM ce_orders WHERE order_dt <> DATE '1900-01-01'
), days AS (
    SELECT unnest(generate_series(make_date(first, 1, 1), make_date(last, 12, 31), INTERVAL 1 DAY))
               ::DATE AS order_dt
    FROM years
)
SELECT order_dt, dayname(order_dt) AS day_in_week, day(order_dt)::INT AS day_number_in_month,
       month(order_dt)::INT AS month_number, monthname(order_dt) AS month_name,
       quarter(order_dt)::INT AS quarter_number, year(order_dt)::INT AS "year"
FROM days WHERE order_dt <> DATE '1900-01-01'
UNION ALL
SELECT DATE '1900-01-01', 'n.a.', -1, -1, 'n.a.', -1, -1
