-- uses: invoice_headers, invoice_records
WITH lines AS (
    SELECT *, [nullif(field, '') FOR field IN fields] AS cells
    FROM invoice_records JOIN invoice_headers USING (file_path)
    WHERE NOT is_header
)
SELECT file_path, line_no, supplier, month AS invoice_month, header, cells,
       header_ok AND fields IS NOT NULL AND len(fields) >= len(header) AND len([
           i FOR i IN generate_series(1, len(cells))
           IF cells[i] IS NOT NULL AND (
               i > len(header)
               OR list_contains(amounts, header[i]) AND NOT regexp_full_match(cells[i], '-?[0-9]{1,12}(\.[0-9]{1,6})?')
               OR list_contains(counts, header[i]) AND NOT regexp_full_match(cells[i], '-?[0-9]{1,12}')
           )
       ]) = 0 AS is_good
FROM lines
