-- uses: device_snapshot, itemised_charges
SELECT month, product_imei, sim, entity, product, state,
       if(regexp_full_match(coalesce(if(sim IN ('Intelligent', 'Eseye'), iccid, imsi), ''), '0*'),
          'no_identifier', 'no_charge') AS reason
FROM device_snapshot d
WHERE EXISTS (SELECT 1 FROM itemised_charges i WHERE i.month = d.month AND i.supplier = d.sim)
  AND NOT EXISTS (SELECT 1 FROM itemised_charges i WHERE i.month = d.month AND i.product_imei = d.product_imei)
