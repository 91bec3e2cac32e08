SELECT state_id, product_imei, created_at,
       max(created_at) OVER (
           PARTITION BY product_imei ORDER BY state_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       ) AS newest_before,
       date_trunc('month', created_at) <> date_trunc('month', newest_before) AS crosses_month
FROM product_states
WHERE product_imei IS NOT NULL AND created_at IS NOT NULL
QUALIFY created_at < newest_before
