-- uses: invoice_data_lines
SELECT file_path, line_no, invoice_month,
       cells[list_position(header, 'IMSI')] AS imsi,
       cells[list_position(header, 'TARIFF NAME')] AS tariff_name,
       cells[list_position(header, 'PRODUCT')] AS product,
       cells[list_position(header, 'USAGE TYPE DESC')] AS usage_type_desc,
       cells[list_position(header, 'NET CHARGE')] AS net_charge
FROM invoice_data_lines
WHERE is_good AND supplier = 'Vodafone'
