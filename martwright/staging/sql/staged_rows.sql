-- Both staging tables with their tags and the typed value of every readable field.
WITH staged AS (
    SELECT 'company' AS feed, * FROM src_company_sales
    UNION ALL BY NAME
    SELECT 'individual' AS feed, * FROM src_individual_sales
), forms AS (
    SELECT *,
           '^ *([+-]?[0-9]+) *$' AS whole,
           '^ *([+-]?[0-9]+(\.[0-9]+)?) *$' AS number,
           '^ *([0-9]{4}-[0-9]{2}-[0-9]{2}) *$' AS iso_date
    FROM staged
)
SELECT * EXCLUDE (whole, number, iso_date),
       'SA_' || upper(feed) || '_SALES' AS source_system,
       'SRC_' || upper(feed) || '_SALES' AS source_entity,
       try_cast(regexp_extract(quantityordered, whole, 1) AS INT) AS quantity,
       try_cast(regexp_extract(qtr, whole, 1) AS INT) AS qtr_value,
       try_cast(regexp_extract("month", whole, 1) AS INT) AS month_value,
       try_cast(regexp_extract("year", whole, 1) AS INT) AS year_value,
       try_cast(regexp_extract(price_each, number, 1) AS DECIMAL(10, 2)) AS price,
       try_cast(regexp_extract(cogs_each, number, 1) AS DECIMAL(10, 2)) AS cost,
       try_cast(regexp_extract(total_sales, number, 1) AS DECIMAL(10, 2)) AS total,
       try_cast(try_cast(regexp_extract(discount_rate, number, 1) AS DECIMAL(18, 0)) AS INT)
           AS rate,
       if(regexp_extract(orderdate, iso_date, 1) >= '1900', try_cast(orderdate AS DATE), NULL)
           AS order_dt,
       quantityordered IS NOT NULL AND quantity IS NULL AS bad_quantity,
       price_each IS NOT NULL AND price IS NULL AS bad_price,
       cogs_each IS NOT NULL AND cost IS NULL AS bad_cost,
       orderdate IS NOT NULL AND order_dt IS NULL AS bad_date,
       discount_rate IS NOT NULL AND rate IS NULL AS bad_rate
FROM forms
