-- uses: invoice_file_names, invoice_records
WITH layouts(suppliers, texts, amounts, counts) AS (
    VALUES
        (['WL', 'Intelligent'], ['ctn'],
         ['rental', 'gprs', 'gprs_usage', 'gprsroam', 'sms', 'smsroam', 'nettotal'], ['sms_usage']),
        (['Aeris'], ['IMSI', 'ICCID', 'RATE PLAN NAME', 'POOL NAME', 'HOME ZONE', 'ZONE_NAME', 'BILL STATUS'],
         ['TOTAL DEVICE CHARGES', 'TOTAL MONTHLY CHARGES', 'BILL TOTAL TRAFFIC CHARGES',
          'BILL SMS MT TRAFFIC CHARGES', 'BILL SMS MO TRAFFIC CHARGES', 'BILL PKT KB'],
         ['BILL SMS MT MSGS', 'BILL SMS MO MSGS']),
        (['Eseye'], ['ItemRef', 'ICCID', 'PackageID', 'Currency'], ['Quantity', 'Rate', 'Amount'], []),
        (['Vodafone'], ['IMSI', 'TARIFF NAME', 'PRODUCT', 'USAGE TYPE DESC', 'NET CHARGE'], [], [])
)
SELECT f.file_path, f.supplier, f.month, r.fields AS header, amounts, counts,
       coalesce(
           list_sort([name FOR name IN r.fields IF list_contains(texts || amounts || counts, name)])
           = list_sort(texts || amounts || counts),
           false
       ) AS header_ok
FROM invoice_file_names f
JOIN layouts ON list_contains(suppliers, f.supplier)
LEFT JOIN invoice_records r ON r.file_path = f.file_path AND r.is_header
