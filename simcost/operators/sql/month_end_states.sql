-- uses: months
WITH winners AS (
    SELECT m.month, s.product_imei, max(s.state_id) AS state_id
    FROM product_states s JOIN months m ON s.created_at < m.month_end
    WHERE s.product_imei IS NOT NULL
    GROUP BY ALL
)
SELECT w.month, w.product_imei, w.state_id, s.current_state_type, n.ref_name AS state, s.created_at
FROM winners w
JOIN product_states s USING (state_id)
LEFT JOIN registry_names n ON n.ref_table = 'state_type' AND n.ref_id = s.current_state_type
