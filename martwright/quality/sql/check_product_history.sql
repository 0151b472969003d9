WITH pairs AS (
    SELECT *, lead(insert_dt) OVER history AS next_start,
           lead((price_each, cost_each, prod_category_id)) OVER history AS next_values
    FROM ce_products_scd
    WINDOW history AS (PARTITION BY products_src_id ORDER BY insert_dt, prod_id)
)
SELECT products_src_id, count(*) AS versions, count(*) FILTER (is_active = 'Y') AS active_versions,
       count(*) FILTER (end_dt < next_start) AS gap_pairs,
       count(*) FILTER (end_dt > next_start) AS overlap_pairs,
       count(*) FILTER ((price_each, cost_each, prod_category_id) = next_values) AS idle_pairs,
       count(*) FILTER ((is_active = 'Y') <> (end_dt = TIMESTAMP '9999-12-31')) AS flag_errors
FROM pairs
GROUP BY products_src_id
HAVING active_versions <> 1 OR greatest(gap_pairs, overlap_pairs, idle_pairs, flag_errors) > 0
