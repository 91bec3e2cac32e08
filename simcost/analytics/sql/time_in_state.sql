-- uses: months
WITH stays AS (
    SELECT product_imei, current_state_type, created_at AS starts,
           lead(created_at, 1, TIMESTAMP 'infinity') OVER (PARTITION BY product_imei ORDER BY created_at, state_id) AS ends
    FROM product_states
    WHERE product_imei IS NOT NULL AND created_at IS NOT NULL
)
SELECT m.month, current_state_type, n.ref_name AS state, count(DISTINCT product_imei) AS devices,
       sum(epoch_us(least(ends, m.month_end)) - epoch_us(greatest(starts, m.month))) / 86400e6 AS device_days
FROM stays
JOIN months m ON starts < m.month_end AND ends > m.month
LEFT JOIN registry_names n ON n.ref_table = 'state_type' AND n.ref_id = current_state_type
WHERE ends > starts
GROUP BY ALL
