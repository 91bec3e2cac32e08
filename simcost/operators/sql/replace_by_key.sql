-- uses: load_vodafone_invoice_files
SELECT * EXCLUDE (line_id) FROM vodafone_lines
WHERE invoice_month NOT IN (SELECT invoice_month FROM load_vodafone_invoice_files)
UNION ALL
SELECT * EXCLUDE (file_path, line_no) FROM load_vodafone_invoice_files
