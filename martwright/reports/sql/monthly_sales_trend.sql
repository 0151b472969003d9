WITH sold AS (
    SELECT *, date_trunc('month', order_dt)::DATE AS order_month FROM ${sales}
), months AS (
    SELECT source_system,
           unnest(range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH))::DATE
               AS order_month
    FROM (SELECT DISTINCT source_system FROM sold)
), sums AS (
    SELECT source_system, order_month, count(net) AS order_count,
           coalesce(sum(net), 0) AS net_amount,
           coalesce(sum(net) - sum(cost), 0) AS margin
    FROM months LEFT JOIN sold USING (source_system, order_month)
    GROUP BY source_system, order_month
)
SELECT m.*,
       sum(m.net_amount) OVER (PARTITION BY m.source_system, year(m.order_month)
                               ORDER BY m.order_month) AS net_ytd,
       (m.net_amount - e.net_amount) / nullif(e.net_amount, 0) AS growth
FROM sums m
LEFT JOIN sums e
       ON e.source_system = m.source_system AND e.order_month = m.order_month - INTERVAL 1 YEAR
