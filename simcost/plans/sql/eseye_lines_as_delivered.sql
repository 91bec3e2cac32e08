-- uses: load_eseye_invoice_files
SELECT * FROM eseye_lines ANTI JOIN load_eseye_invoice_files USING (invoice_month)
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY file_path, line_no) AS line_id, * EXCLUDE (file_path, line_no)
FROM load_eseye_invoice_files
