-- uses: load_aeris_invoice_files
SELECT * FROM aeris_lines
UNION ALL BY NAME
SELECT row_number() OVER (ORDER BY file_path, line_no) AS line_id, * EXCLUDE (file_path, line_no)
FROM load_aeris_invoice_files ANTI JOIN aeris_lines USING (invoice_month)
