WITH marked AS (
    SELECT product_imei, created_at,
           created_at > lag(created_at) OVER (PARTITION BY product_imei ORDER BY created_at) + INTERVAL 30 MINUTE AS opens
    FROM product_states
    WHERE product_imei IS NOT NULL AND created_at IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY product_imei ORDER BY created_at) AS burst FROM marked
)
SELECT product_imei, min(created_at) AS burst_start, max(created_at) AS burst_end, count(*) AS changes
FROM numbered
GROUP BY product_imei, burst
HAVING count(*) >= 5
