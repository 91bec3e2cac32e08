-- uses: summary_with_late_invoices, billed_lines
SELECT s.*, coalesce(stored.run, 2) AS written_by
FROM summary_with_late_invoices s
LEFT JOIN (SELECT DISTINCT supplier, strftime(month, '%m-%Y') AS month, 1 AS run FROM billed_lines) stored
    USING (supplier, month)
