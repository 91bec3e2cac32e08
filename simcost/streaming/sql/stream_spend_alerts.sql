-- uses: vodafone_amounts
WITH running AS (
    SELECT invoice_month AS month, imsi, line_id,
           sum(amount) OVER (PARTITION BY invoice_month, imsi ORDER BY line_id) AS running_total
    FROM vodafone_amounts
    WHERE imsi IS NOT NULL AND product IS NOT NULL AND amount IS NOT NULL
)
SELECT month, imsi, spend_limit, line_id, running_total
FROM running JOIN (VALUES (5), (20), (100)) limits(spend_limit) ON running_total > spend_limit
QUALIFY row_number() OVER (PARTITION BY month, imsi, spend_limit ORDER BY line_id) = 1
