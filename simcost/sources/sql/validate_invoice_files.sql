-- uses: invoice_headers, invoice_data_lines
SELECT file_path, h.supplier, h.month, h.header_ok,
       count(*) FILTER (is_good) AS good_lines, count(*) FILTER (NOT is_good) AS bad_lines
FROM invoice_headers h LEFT JOIN invoice_data_lines USING (file_path)
GROUP BY ALL
