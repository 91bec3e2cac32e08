-- uses: months, aeris_sim_charges, device_snapshot
SELECT c.month, 'Aeris' AS supplier, c.* EXCLUDE (month), sim, product_imei,
       coalesce(entity, 'Unassigned spare part') AS entity,
       coalesce(product, '<spare part>') AS product, coalesce(state, '<spare_part>') AS state
FROM aeris_sim_charges c
LEFT JOIN device_snapshot d ON d.month = c.month AND d.sim = 'Aeris' AND d.imsi = c.imsi
WHERE c.month IN (SELECT month FROM months)
