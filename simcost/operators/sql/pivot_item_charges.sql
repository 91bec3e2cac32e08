-- uses: consolidate_by_item
SELECT month, iccid, max(tariff) FILTER (item_ref = 'Service') AS tariff,
       sum(amount) FILTER (item_ref = 'Service') AS rental,
       sum(quantity) FILTER (item_ref = 'Service') AS service_quantity,
       sum(rate) FILTER (item_ref = 'Service') AS service_rate,
       sum(amount) FILTER (item_ref = 'Data') AS data,
       sum(quantity) FILTER (item_ref = 'Data') AS data_quantity,
       sum(rate) FILTER (item_ref = 'Data') AS data_rate,
       sum(amount) FILTER (item_ref IN ('SMS', 'APISMSMT')) AS sms,
       sum(quantity) FILTER (item_ref IN ('SMS', 'APISMSMT')) AS sms_quantity,
       sum(rate) FILTER (item_ref IN ('SMS', 'APISMSMT')) AS sms_rate
FROM consolidate_by_item
WHERE item_ref IN ('Service', 'Data', 'SMS', 'APISMSMT')
GROUP BY month, iccid
