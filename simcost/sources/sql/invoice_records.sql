-- uses: invoice_file_names
-- The header and data lines of invoice files, split into fields; null where a quote is left open.
WITH lines AS (
    SELECT file_path, line_no, line_no = if(supplier = 'Eseye', 2, 1) AS is_header,
           if(is_header, ltrim(line_text, chr(65279)), line_text) AS text
    FROM invoice_inbox JOIN invoice_file_names USING (file_path)
    WHERE supplier IS NOT NULL AND line_no >= if(supplier = 'Eseye', 2, 1) AND line_text <> ''
)
SELECT file_path, line_no, is_header,
       CASE WHEN regexp_full_match(text || ',', '(("([^"]|"")*"|[^",][^,]*|),)+') THEN
           [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
            FOR field IN regexp_extract_all(text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)]
       END AS fields
FROM lines
