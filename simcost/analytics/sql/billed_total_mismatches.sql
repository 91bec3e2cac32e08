WITH lines AS (
    SELECT supplier, invoice_month AS month, line_id, nettotal AS billed, [rental, gprs, gprsroam, sms, smsroam] AS terms
    FROM wl_lines
    UNION ALL
    SELECT 'Aeris', invoice_month, line_id, total_device_charges,
           [total_monthly_charges, bill_total_traffic_charges, bill_sms_mt_traffic_charges, bill_sms_mo_traffic_charges]
    FROM aeris_lines
)
SELECT supplier, month, line_id, billed, coalesce(list_sum(terms), 0) AS expected,
       billed - expected AS difference, len(terms) - list_count(terms) AS null_terms
FROM lines
WHERE abs(difference) > 0.005
