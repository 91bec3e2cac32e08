-- uses: aeris_sim_charges, eseye_sim_charges, vodafone_sim_charges
WITH charges AS (
    SELECT 'Aeris' AS supplier, month, imsi AS sim_key, rental, data, sms, total FROM aeris_sim_charges
    UNION ALL
    SELECT 'Eseye', month, iccid, rental, data, sms, total FROM eseye_sim_charges
    UNION ALL
    SELECT 'Vodafone', month, imsi, rental, data, sms, total FROM vodafone_sim_charges
    UNION ALL
    SELECT supplier, invoice_month, ctn, rental, gprs, sms, nettotal FROM wl_lines
    UNION ALL
    SELECT supplier, invoice_month, ctn, NULL, gprsroam, smsroam, NULL FROM wl_lines
)
SELECT supplier, month, sim_key, if(supplier IN ('Intelligent', 'Eseye'), 'USD', 'GBP') AS currency,
       coalesce(sum(rental), 0) AS rental, coalesce(sum(data), 0) AS data,
       coalesce(sum(sms), 0) AS sms, coalesce(sum(total), 0) AS total
FROM charges
WHERE sim_key IS NOT NULL
GROUP BY supplier, month, sim_key
