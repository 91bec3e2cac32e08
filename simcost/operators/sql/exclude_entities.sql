SELECT l.entity_id, l.product_imei, l.date_added, l.date_removed, n.ref_name AS entity
FROM product_entity_linker l
LEFT JOIN registry_names n ON n.ref_table = 'entity' AND n.ref_id = l.entity_id
WHERE n.ref_name IS DISTINCT FROM 'Consortium'
