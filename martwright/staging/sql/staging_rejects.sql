SELECT feed, ordernumber, refresh_dt, column_name, problem, raw_value
FROM ${staged_rows} s,
     LATERAL (VALUES ('ordernumber', 'missing', s.ordernumber, s.ordernumber IS NULL),
                     ('productcode', 'missing', s.productcode, s.productcode IS NULL),
                     ('quantityordered', 'unreadable', s.quantityordered, s.bad_quantity),
                     ('price_each', 'unreadable', s.price_each, s.bad_price),
                     ('cogs_each', 'unreadable', s.cogs_each, s.bad_cost),
                     ('orderdate', 'unreadable', s.orderdate, s.bad_date),
                     ('discount_rate', 'unreadable', s.discount_rate, s.bad_rate)
     ) tests (column_name, problem, raw_value, fails)
WHERE fails
