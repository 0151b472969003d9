WITH placed AS (
    SELECT s.cust_id, net, coalesce(n.country, 'n.a.') AS land, coalesce(t.city, 'n.a.') AS town
    FROM ${sales} s
    LEFT JOIN ce_customers c ON c.cust_id = s.cust_id
    LEFT JOIN ce_addresses a ON a.address_id = c.address_id
    LEFT JOIN ce_cities t ON t.city_id = a.city_id
    LEFT JOIN ce_countries n ON n.country_id = t.country_id
)
SELECT CASE WHEN land IS NULL THEN 'total' WHEN town IS NULL THEN 'country' ELSE 'city' END
           AS level,
       coalesce(land, 'ALL') AS country, coalesce(town, 'ALL') AS city, count(*) AS order_count,
       count(DISTINCT cust_id) AS customers, sum(net) AS net_amount
FROM placed GROUP BY ROLLUP (land, town) HAVING count(*) > 0
