-- uses: latest_per_key
SELECT product_imei, state_id, current_state_type, n.ref_name AS state, created_at
FROM latest_per_key
LEFT JOIN registry_names n ON n.ref_table = 'state_type' AND n.ref_id = current_state_type
