-- uses: enrich_devices
SELECT month,
       CASE WHEN a.product_imei IS NULL THEN 'entered' WHEN b.product_imei IS NULL THEN 'left'
            WHEN a.entity IS NOT DISTINCT FROM b.entity THEN 'stayed' ELSE 'transferred' END AS movement,
       a.entity AS from_entity, b.entity AS to_entity, count(*) AS devices
FROM (SELECT * REPLACE (CAST(month + INTERVAL 1 MONTH AS DATE) AS month) FROM enrich_devices) a
FULL JOIN enrich_devices b USING (month, product_imei)
WHERE month BETWEEN DATE '2014-02-01' AND DATE '2015-12-01'
GROUP BY ALL
