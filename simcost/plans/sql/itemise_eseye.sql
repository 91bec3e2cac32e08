-- uses: months, eseye_sim_charges, device_snapshot
SELECT c.month, 'Eseye' AS supplier, c.iccid, CASE WHEN rental IS NOT NULL THEN 'Service' END AS item_ref,
       coalesce(tariff, 'SMS') AS tariff, product_imei,
       coalesce(entity, 'Unassigned spare part') AS entity,
       coalesce(product, '<spare part>') AS product, coalesce(state, '<spare_part>') AS state,
       rental, data, sms, total
FROM eseye_sim_charges c
LEFT JOIN device_snapshot d ON d.month = c.month AND d.sim = 'Eseye' AND d.iccid = c.iccid
WHERE c.month IN (SELECT month FROM months)
