SELECT country AS countries_src_id, country, source_system, source_entity,
       ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM (SELECT DISTINCT ON (country) * FROM ${staged_rows} ORDER BY country, feed) s
WHERE country IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ce_countries t
    WHERE t.countries_src_id = s.country
      AND t.source_system = s.source_system AND t.source_entity = s.source_entity)
