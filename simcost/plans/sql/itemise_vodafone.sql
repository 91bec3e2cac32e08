-- uses: attribute_charges
SELECT month, supplier, imsi, device_iccid AS iccid, coalesce(tariff, '<deleted>') AS tariff, sim, product_imei,
       coalesce(entity, 'Product not in registry') AS entity,
       coalesce(product, '<deleted>') AS product, coalesce(state, '<deleted>') AS state,
       rental, data, sms, total
FROM attribute_charges
