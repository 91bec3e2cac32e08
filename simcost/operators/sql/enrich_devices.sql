-- uses: resolve_owner
SELECT product_imei, o.month, o.entity, o.sim, p.imsi, p.iccid, n.ref_name AS product
FROM resolve_owner o
JOIN products p USING (product_imei)
LEFT JOIN registry_names n ON n.ref_table = 'product_type' AND n.ref_id = p.product_type_id
