-- uses: vodafone_amounts
SELECT invoice_month AS month, imsi, usage_type_desc AS usage,
       coalesce(min(line_id) FILTER (tariff_name IS NOT NULL), min(line_id)) AS line_id,
       arg_min(tariff_name, line_id) AS tariff, arg_min(product, line_id) AS service,
       coalesce(sum(amount), 0) AS amount
FROM vodafone_amounts
WHERE product IS NOT NULL AND imsi IS NOT NULL AND usage_type_desc IS NOT NULL
GROUP BY 1, 2, 3
