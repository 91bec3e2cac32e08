-- uses: itemised_charges
SELECT product_imei, currency, min(month) AS first_month, max(month) AS last_month,
       count(DISTINCT month) AS billed_months, count(DISTINCT supplier) AS suppliers, count(DISTINCT entity) AS owners,
       min(entity) FILTER (month = latest) AS last_entity, min(state) FILTER (month = latest) AS last_state,
       coalesce(sum(rental), 0) AS rental, coalesce(sum(data), 0) AS data,
       coalesce(sum(sms), 0) AS sms, coalesce(sum(total), 0) AS total,
       coalesce(sum(total) FILTER (state <> 'Active'), 0) AS inactive_total
FROM (SELECT *, max(month) OVER (PARTITION BY product_imei, currency) AS latest FROM itemised_charges)
WHERE product_imei IS NOT NULL
GROUP BY product_imei, currency
