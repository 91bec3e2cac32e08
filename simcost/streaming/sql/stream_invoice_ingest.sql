-- uses: validate_invoice_files
SELECT supplier, month, count(*) AS files, count(*) FILTER (NOT header_ok) AS refused_files,
       CAST(sum(good_lines) AS BIGINT) AS loaded_lines, CAST(sum(bad_lines) AS BIGINT) AS quarantined_lines
FROM validate_invoice_files
GROUP BY ALL
