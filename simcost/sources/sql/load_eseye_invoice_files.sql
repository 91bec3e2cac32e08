-- uses: invoice_data_lines
SELECT file_path, line_no, invoice_month,
       cells[list_position(header, 'ItemRef')] AS item_ref,
       cells[list_position(header, 'ICCID')] AS iccid,
       cells[list_position(header, 'PackageID')] AS package_id,
       CAST(cells[list_position(header, 'Quantity')] AS DECIMAL(18, 6)) AS quantity,
       cells[list_position(header, 'Currency')] AS currency,
       CAST(cells[list_position(header, 'Rate')] AS DECIMAL(18, 6)) AS rate,
       CAST(cells[list_position(header, 'Amount')] AS DECIMAL(18, 6)) AS amount
FROM invoice_data_lines
WHERE is_good AND supplier = 'Eseye'
