SELECT * FROM product_states
WHERE state_id IN (
    SELECT max(state_id) FROM product_states WHERE product_imei IS NOT NULL GROUP BY product_imei
)
