-- uses: months, vodafone_sim_charges, device_snapshot
SELECT month, 'Vodafone' AS supplier, imsi, c.tariff, c.rental, c.data, c.sms, c.total, imsi AS sim_key,
       d.product_imei, d.entity, d.sim, d.imsi AS device_imsi, d.iccid AS device_iccid, d.product, d.state
FROM vodafone_sim_charges c LEFT JOIN device_snapshot d USING (month, imsi)
WHERE month IN (SELECT month FROM months)
