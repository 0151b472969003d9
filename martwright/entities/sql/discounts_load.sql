SELECT DISTINCT ON (discount_code) discount_code AS discounts_src_id, rate AS discount_rate,
       if(feed = 'company', 'SA_SALES_COMPANIES', 'SA_SALES_INDIVIDUALS') AS source_system,
       source_entity, ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM ${staged_rows}
WHERE discount_code IS NOT NULL AND rate IS NOT NULL
  AND discount_code NOT IN (SELECT discounts_src_id FROM ce_discounts)
ORDER BY discount_code, rate DESC, feed
