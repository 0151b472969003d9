SELECT ordernumber, c.refresh_dt AS company_refresh_dt, i.refresh_dt AS individual_refresh_dt
FROM (SELECT DISTINCT ordernumber, refresh_dt FROM src_company_sales) c
JOIN (SELECT DISTINCT ordernumber, refresh_dt FROM src_individual_sales) i USING (ordernumber)
WHERE c.refresh_dt BETWEEN i.refresh_dt - INTERVAL 840 HOUR AND i.refresh_dt + INTERVAL 840 HOUR
