WITH ordered AS (
    SELECT *, date_trunc('month', min(order_dt) OVER (PARTITION BY customers_src_id))::DATE
                  AS cohort_month
    FROM ${customer_orders} WHERE customers_src_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customers_src_id) AS cohort_size FROM ordered GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_dt)::INT AS months_since,
       count(DISTINCT customers_src_id) AS active_customers, cohort_size,
       active_customers / cohort_size AS retention
FROM ordered JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, months_since, cohort_size
