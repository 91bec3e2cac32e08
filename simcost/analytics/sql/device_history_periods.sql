-- uses: device_snapshot
WITH marked AS (
    SELECT *, lag((month + INTERVAL 1 MONTH, entity, sim, state)) OVER (PARTITION BY product_imei ORDER BY month)
              IS DISTINCT FROM (CAST(month AS TIMESTAMP), entity, sim, state) AS opens
    FROM device_snapshot
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_imei ORDER BY month) AS version FROM marked
)
SELECT product_imei, version, min(month) AS first_month, max(month) AS last_month, entity, sim, state,
       max(month) = DATE '2015-12-01' AS is_current
FROM numbered
GROUP BY product_imei, version, entity, sim, state
