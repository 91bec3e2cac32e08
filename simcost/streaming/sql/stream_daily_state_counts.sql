SELECT CAST(created_at AS DATE) AS day, current_state_type, count(DISTINCT (product_imei, created_at)) AS changes
FROM product_states
WHERE product_imei IS NOT NULL AND created_at IS NOT NULL
GROUP BY ALL
