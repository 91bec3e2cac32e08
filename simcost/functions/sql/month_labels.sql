-- uses: billed_lines
SELECT DISTINCT supplier, month,
       strftime(month, '%m-%Y') AS summary_label, strftime(month, '%y-%b') AS snapshot_label,
       strftime(month, '%Y%m') || '_invoice_' || supplier || '.csv' AS invoice_name,
       strftime(month, '%Y-%m (%b) ') || supplier || ' Itemised Report.csv' AS itemised_name,
       strftime(month, '%Y-%m (%b) - ') || supplier || ' - Summary Report.csv' AS summary_name
FROM billed_lines
