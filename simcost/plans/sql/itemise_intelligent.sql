-- uses: months, attach_tariff, device_snapshot
SELECT l.month, supplier, line_id, ctn, l.iccid, tariff, status, mno_account, sim, product_imei,
       coalesce(entity, 'Unassigned spare part') AS entity,
       coalesce(product, '<spare part>') AS product, coalesce(state, '<spare_part>') AS state,
       rental, data, sms, total, data_usage, sms_usage
FROM attach_tariff l
LEFT JOIN device_snapshot d ON d.month = l.month AND d.sim = l.supplier AND d.iccid = l.iccid
WHERE supplier = 'Intelligent' AND l.month IN (SELECT month FROM months)
