WITH staged AS (
    SELECT * FROM ${staged_rows} WHERE ordernumber IS NOT NULL
), different AS (
    SELECT ordernumber, count(*) AS variants
    FROM (SELECT DISTINCT * EXCLUDE (refresh_dt) FROM staged) GROUP BY ordernumber
)
SELECT ordernumber, count(*) FILTER (feed = 'company') AS company_rows,
       count(*) FILTER (feed = 'individual') AS individual_rows, variants,
       CASE WHEN company_rows > 0 AND individual_rows > 0 THEN 'cross_feed'
            WHEN variants > 1 THEN 'conflict' ELSE 'copy' END AS kind,
       min(refresh_dt) AS first_refresh_dt, max(refresh_dt) AS last_refresh_dt
FROM staged JOIN different USING (ordernumber)
GROUP BY ordernumber, variants
HAVING count(*) > 1
