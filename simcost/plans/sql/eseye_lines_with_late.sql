-- uses: load_eseye_invoice_files
SELECT * FROM eseye_lines
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY file_path, line_no) AS line_id, * EXCLUDE (file_path, line_no)
FROM load_eseye_invoice_files ANTI JOIN eseye_lines USING (invoice_month)
