-- uses: vodafone_amounts
SELECT supplier, invoice_month AS month, line_id, ctn AS sim_key, nettotal AS billed FROM wl_lines
UNION ALL
SELECT 'Aeris', invoice_month, line_id, trim(trim(imsi, '='), '"'), total_device_charges FROM aeris_lines
UNION ALL
SELECT 'Eseye', invoice_month, line_id, trim(iccid, ''''), amount FROM eseye_lines
UNION ALL
SELECT 'Vodafone', invoice_month, line_id, imsi, amount FROM vodafone_amounts
