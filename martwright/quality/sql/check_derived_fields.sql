WITH checks AS (
    SELECT feed, unnest(['total_sales', 'qtr', 'month', 'year']) AS column_name
    FROM (VALUES ('company'), ('individual')) feeds (feed)
), gaps AS (
    SELECT feed, column_name, refresh_dt, CASE column_name
        WHEN 'total_sales' THEN total - price::DECIMAL(22, 2) * quantity
        WHEN 'qtr' THEN qtr_value - quarter(order_dt)
        WHEN 'month' THEN month_value - month(order_dt)
        WHEN 'year' THEN year_value - year(order_dt)
        END AS gap
    FROM checks LEFT JOIN ${staged_rows} USING (feed)
)
SELECT feed, column_name, count(gap) AS checked_rows,
       count(refresh_dt) - count(gap) AS skipped_rows,
       count(*) FILTER (gap <> 0) AS wrong_rows,
       if(column_name = 'total_sales', coalesce(sum(gap), 0), NULL) AS total_gap
FROM gaps GROUP BY feed, column_name
