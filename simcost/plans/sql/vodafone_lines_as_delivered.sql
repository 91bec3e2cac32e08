-- uses: load_vodafone_invoice_files
SELECT * FROM vodafone_lines ANTI JOIN load_vodafone_invoice_files USING (invoice_month)
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY file_path, line_no) AS line_id, * EXCLUDE (file_path, line_no)
FROM load_vodafone_invoice_files
