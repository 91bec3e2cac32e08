-- uses: invoice_data_lines
SELECT file_path, line_no, supplier, invoice_month,
       cells[list_position(header, 'ctn')] AS ctn,
       CAST(cells[list_position(header, 'rental')] AS DECIMAL(18, 6)) AS rental,
       CAST(cells[list_position(header, 'gprs')] AS DECIMAL(18, 6)) AS gprs,
       CAST(cells[list_position(header, 'gprs_usage')] AS DECIMAL(18, 6)) AS gprs_usage,
       CAST(cells[list_position(header, 'gprsroam')] AS DECIMAL(18, 6)) AS gprsroam,
       CAST(cells[list_position(header, 'sms')] AS DECIMAL(18, 6)) AS sms,
       CAST(cells[list_position(header, 'sms_usage')] AS BIGINT) AS sms_usage,
       CAST(cells[list_position(header, 'smsroam')] AS DECIMAL(18, 6)) AS smsroam,
       CAST(cells[list_position(header, 'nettotal')] AS DECIMAL(18, 6)) AS nettotal
FROM invoice_data_lines
WHERE is_good AND supplier IN ('WL', 'Intelligent')
