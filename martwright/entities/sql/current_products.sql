SELECT DISTINCT ON (products_src_id) *
FROM ce_products_scd
WHERE is_active = 'Y'
ORDER BY products_src_id, update_dt DESC, prod_id DESC
