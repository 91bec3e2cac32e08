-- uses: billed_lines
WITH groups AS (
    SELECT * EXCLUDE (line_id), min(line_id) AS first_line_id, count(*) AS copies FROM wl_lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Aeris' AS supplier, * EXCLUDE (line_id), min(line_id) AS first_line_id, count(*) AS copies FROM aeris_lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Eseye' AS supplier, * EXCLUDE (line_id), min(line_id) AS first_line_id, count(*) AS copies FROM eseye_lines GROUP BY ALL
    UNION ALL BY NAME
    SELECT 'Vodafone' AS supplier, * EXCLUDE (line_id), min(line_id) AS first_line_id, count(*) AS copies FROM vodafone_lines GROUP BY ALL
)
SELECT g.supplier, l.month, first_line_id, copies, (copies - 1) * coalesce(CAST(l.billed AS DECIMAL(28, 6)), 0) AS excess
FROM groups g JOIN billed_lines l ON l.supplier = g.supplier AND l.line_id = g.first_line_id
WHERE copies > 1
