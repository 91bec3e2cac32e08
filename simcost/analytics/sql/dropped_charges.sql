-- uses: vodafone_amounts
WITH reasons AS (
    SELECT 'Aeris' AS supplier, invoice_month AS month, total_device_charges AS billed,
           CASE WHEN bill_status = 'PROV' THEN 'provisioning'
                WHEN rate_plan_name IN ('90DAYSTRIAL_GLOBAL_10MB', '90DAYSTRIAL_GLOBAL') THEN 'trial'
                WHEN imsi IS NULL THEN 'no_sim' END AS reason
    FROM aeris_lines
    UNION ALL
    SELECT 'Eseye', invoice_month, amount,
           CASE WHEN iccid IS NULL THEN 'no_sim'
                WHEN item_ref IN ('Service', 'Data', 'SMS', 'APISMSMT') THEN NULL
                ELSE 'other_type' END
    FROM eseye_lines
    UNION ALL
    SELECT 'Vodafone', invoice_month, amount,
           CASE WHEN product IS NULL THEN 'no_product'
                WHEN imsi IS NULL THEN 'no_sim'
                WHEN usage_type_desc IN ('Recurring Charge', 'Non Recurring Charge', 'Packet Data Usage', 'SMS MO') THEN NULL
                ELSE 'other_type' END
    FROM vodafone_amounts
)
SELECT supplier, month, reason, count(*) AS line_count, coalesce(sum(billed), 0) AS amount
FROM reasons
WHERE reason IS NOT NULL
GROUP BY ALL
