SELECT city AS cities_src_id, city,
       (SELECT coalesce(min(country_id), -1) FROM ce_countries WHERE countries_src_id = s.country)
           AS country_id,
       source_system, source_entity, ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM (SELECT DISTINCT ON (city) * FROM ${staged_rows} ORDER BY city, feed, refresh_dt, country) s
WHERE city IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM ce_cities t
    WHERE t.cities_src_id = s.city
      AND t.source_system = s.source_system AND t.source_entity = s.source_entity)
