-- uses: billing_month
SELECT *,
       invref IS NOT NULL AND month IS NOT NULL
       AND row_number() OVER (PARTITION BY supplier, month, invref IS NULL ORDER BY response_id, position) = 1
       AS chosen
FROM billing_month
