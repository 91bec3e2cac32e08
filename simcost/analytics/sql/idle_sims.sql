WITH lines AS (
    SELECT *, max(invoice_month) OVER (PARTITION BY supplier) AS latest,
           max(invoice_month) FILTER (gprs_usage > 0 OR sms_usage > 0) OVER (PARTITION BY supplier, ctn) AS last_used_month
    FROM wl_lines
)
SELECT supplier, ctn, last_used_month,
       count(DISTINCT invoice_month) FILTER (coalesce(invoice_month > last_used_month, true)) AS idle_months,
       coalesce(sum(rental) FILTER (coalesce(invoice_month > last_used_month, true)), 0) AS idle_rental,
       sum(rental) FILTER (invoice_month = latest) AS current_rental
FROM lines
WHERE ctn IS NOT NULL
GROUP BY ALL
HAVING idle_months >= 3 AND current_rental > 0
