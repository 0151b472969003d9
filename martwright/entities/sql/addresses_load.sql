WITH speakers AS (
    SELECT DISTINCT ON (code) *, coalesce(postalcode, 'n.a') AS code
    FROM ${staged_rows}
    WHERE address IS NOT NULL AND city IS NOT NULL
    ORDER BY code, feed, refresh_dt, address, city
)
SELECT code AS addresses_src_id, code AS postal_code, address,
       (SELECT coalesce(min(city_id), -1) FROM ce_cities WHERE cities_src_id = s.city) AS city_id,
       source_system, source_entity, ${load_time} AS insert_dt, ${load_time} AS update_dt
FROM speakers s
WHERE NOT EXISTS (
    SELECT 1 FROM ce_addresses t
    WHERE t.postal_code = s.code
      AND t.source_system = s.source_system AND t.source_entity = s.source_entity)
