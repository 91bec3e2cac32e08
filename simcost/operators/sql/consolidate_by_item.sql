SELECT invoice_month AS month, trim(iccid, '''') AS iccid, item_ref,
       coalesce(min(line_id) FILTER (package_id IS NOT NULL), min(line_id)) AS line_id,
       arg_min(trim(package_id, ''''), line_id) AS tariff, arg_min(currency, line_id) AS currency,
       coalesce(sum(quantity), 0) AS quantity, coalesce(sum(rate), 0) AS rate, coalesce(sum(amount), 0) AS amount
FROM eseye_lines
WHERE iccid IS NOT NULL AND item_ref IS NOT NULL
GROUP BY 1, 2, 3
