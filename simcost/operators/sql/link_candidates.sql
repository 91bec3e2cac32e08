-- uses: exclude_entities, device_sim_parts
SELECT product_imei, entity_id, date_added, date_removed, entity, sim
FROM exclude_entities LEFT JOIN device_sim_parts USING (product_imei)
