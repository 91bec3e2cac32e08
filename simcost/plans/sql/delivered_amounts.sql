-- uses: load_wl_invoice_files, load_aeris_invoice_files, load_eseye_invoice_files, load_vodafone_invoice_files
SELECT supplier, invoice_month AS month, nettotal AS billed FROM load_wl_invoice_files
UNION ALL
SELECT 'Aeris', invoice_month, total_device_charges FROM load_aeris_invoice_files
UNION ALL
SELECT 'Eseye', invoice_month, amount FROM load_eseye_invoice_files
UNION ALL
SELECT 'Vodafone', invoice_month,
       CASE WHEN regexp_full_match(net_charge, '-?[0-9]{1,12}(\.[0-9]{1,6})?')
            THEN try_cast(net_charge AS DECIMAL(18, 6)) END
FROM load_vodafone_invoice_files
