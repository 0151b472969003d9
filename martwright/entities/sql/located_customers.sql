SELECT c.*, a.address, a.postal_code, t.city_id, t.city, n.country_id, n.country
FROM ce_customers c
JOIN ce_addresses a ON a.address_id = c.address_id
JOIN ce_cities t ON t.city_id = a.city_id
JOIN ce_countries n ON n.country_id = t.country_id
