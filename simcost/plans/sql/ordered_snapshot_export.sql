-- uses: device_snapshot
SELECT month, strftime(month, '%y-%b') AS month_label,
       row_number() OVER (PARTITION BY month ORDER BY product_imei) AS position,
       product_imei, entity, sim, product, state
FROM device_snapshot
