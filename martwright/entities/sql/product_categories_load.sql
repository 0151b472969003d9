SELECT DISTINCT ON (product_group)
       coalesce(product_group_code, 'n.a.') AS product_categories_src_id,
       product_group AS prod_category, source_system, source_entity,
       ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM ${staged_rows}
WHERE product_group IS NOT NULL
  AND product_group NOT IN (SELECT prod_category FROM ce_product_categories)
ORDER BY product_group, feed DESC, refresh_dt, product_group_code
