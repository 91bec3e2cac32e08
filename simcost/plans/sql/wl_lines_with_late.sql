-- uses: load_wl_invoice_files
SELECT * FROM wl_lines
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY file_path, line_no) AS line_id, * EXCLUDE (file_path, line_no)
FROM load_wl_invoice_files ANTI JOIN wl_lines USING (supplier, invoice_month)
