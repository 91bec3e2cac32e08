-- uses: sim_monthly_charges, sim_catalog_refresh, aeris_sim_charges, eseye_sim_charges
-- uses: vodafone_sim_charges, billable_lines
WITH metered AS (
    SELECT supplier, invoice_month AS month, ctn AS sim_key, 1024 * CAST(gprs_usage AS DECIMAL(28, 6)) AS kb,
           gprs AS data_charge, CAST(sms_usage AS DECIMAL(28, 6)) AS sms_sent, sms AS sms_charge
    FROM wl_lines
    UNION ALL
    SELECT 'Aeris', invoice_month, trim(trim(imsi, '='), '"'), bill_pkt_kb,
           bill_total_traffic_charges, bill_sms_mo_msgs, bill_sms_mo_traffic_charges
    FROM billable_lines
    UNION ALL
    SELECT 'Eseye', invoice_month, trim(iccid, ''''),
           if(item_ref = 'Data', 1024 * CAST(quantity AS DECIMAL(28, 6)), NULL), if(item_ref = 'Data', amount, NULL),
           if(item_ref = 'SMS', quantity, NULL), if(item_ref = 'SMS', amount, NULL)
    FROM eseye_lines
    UNION ALL
    SELECT 'Vodafone', invoice_month, imsi,
           if(is_data, 1024 * CAST(data_mb AS DECIMAL(28, 6)), NULL), if(is_data, amount, NULL),
           if(is_sms, messages, NULL), if(is_sms, amount, NULL)
    FROM (
        SELECT *, usage_type_desc = 'Packet Data Usage' AS is_data, usage_type_desc = 'SMS MO' AS is_sms,
               if(regexp_full_match(net_charge, '-?[0-9]{1,12}(\.[0-9]{1,6})?'),
                  TRY_CAST(net_charge AS DECIMAL(18, 6)), NULL) AS amount
        FROM vodafone_lines LEFT JOIN vodafone_volumes USING (line_id)
        WHERE product IS NOT NULL
    )
), totals AS (
    SELECT supplier, month, sim_key, CAST(coalesce(sum(kb), 0) * 1000000 AS HUGEINT) AS micro_kb,
           coalesce(sum(data_charge), 0) AS data_charge, coalesce(sum(sms_sent), 0) AS sms_sent,
           coalesce(sum(sms_charge), 0) AS sms_charge
    FROM metered GROUP BY ALL
), tariffs AS (
    SELECT 'Aeris' AS supplier, month, imsi AS sim_key, tariff FROM aeris_sim_charges
    UNION ALL SELECT 'Eseye', month, iccid, tariff FROM eseye_sim_charges
    UNION ALL SELECT 'Vodafone', month, imsi, tariff FROM vodafone_sim_charges
), sole_tariffs AS (
    SELECT supplier, ctn AS sim_key, min(tariff_name) AS listed
    FROM sim_catalog_refresh GROUP BY ALL HAVING count(DISTINCT tariff_name) = 1
)
SELECT supplier, month, sim_key, coalesce(tariff, listed) AS tariff, rental,
       CAST(sign(micro_kb) * ((abs(micro_kb) + 512) // 1024) AS DECIMAL(28, 0)) * 0.000001 AS data_mb,
       data_charge, sms_sent, sms_charge
FROM sim_monthly_charges
JOIN totals USING (supplier, month, sim_key)
LEFT JOIN tariffs USING (supplier, month, sim_key)
LEFT JOIN sole_tariffs USING (supplier, sim_key)
