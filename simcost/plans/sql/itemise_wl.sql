-- uses: months, attach_tariff, device_snapshot
SELECT l.month, supplier, line_id, ctn, l.imsi, l.iccid, tariff, status, mno_account, sim, product_imei,
       coalesce(entity, 'Product not in registry') AS entity,
       coalesce(product, '<deleted>') AS product, coalesce(state, '<deleted>') AS state,
       rental, data, sms, total, data_usage, sms_usage
FROM attach_tariff l
LEFT JOIN device_snapshot d ON d.month = l.month AND d.sim = l.supplier AND d.imsi = l.imsi
WHERE supplier = 'WL' AND l.month IN (SELECT month FROM months)
