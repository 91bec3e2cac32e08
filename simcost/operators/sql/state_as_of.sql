-- uses: resolve_owner, month_end_states
SELECT o.*, s.state_id, s.current_state_type, s.created_at
FROM resolve_owner o LEFT JOIN month_end_states s USING (month, product_imei)
