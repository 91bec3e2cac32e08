-- uses: device_snapshot
SELECT *,
       CASE WHEN month = DATE '2015-03-01' THEN 3 WHEN month < DATE '2015-07-01' THEN 1 ELSE 2 END AS built_by
FROM device_snapshot
