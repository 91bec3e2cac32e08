-- uses: invoice_file_names, billed_lines
SELECT file_path, supplier IS NOT NULL AS is_invoice, supplier, month,
       CASE WHEN supplier IS NOT NULL THEN
           EXISTS (SELECT 1 FROM billed_lines l WHERE l.supplier = f.supplier AND l.month = f.month)
       END AS already_stored,
       line_count
FROM invoice_file_names f
