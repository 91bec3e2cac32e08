-- uses: enrich_devices, month_end_states
SELECT month, product_imei, entity, sim, imsi, iccid, product, state
FROM enrich_devices LEFT JOIN month_end_states USING (month, product_imei)
