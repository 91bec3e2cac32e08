-- uses: billed_lines, device_snapshot, itemised_charges, cost_summary
-- swaps: wl_lines for wl_lines_with_landed, months for months_to_closing
WITH pairs AS (SELECT DISTINCT supplier, month FROM billed_lines JOIN months USING (month))
SELECT strftime(month, 'product_entity_state/%y-%b_product_entity_state.csv') AS path,
       'snapshot' AS kind, CAST(NULL AS VARCHAR) AS supplier, month, count(s.month) AS row_count,
       count(DISTINCT product_imei) AS devices, CAST(NULL AS DECIMAL(28, 6)) AS total
FROM months LEFT JOIN device_snapshot s USING (month) GROUP BY month
UNION ALL
SELECT 'itemisations/' || supplier || strftime(month, '/%Y-%m (%b) ') || supplier || ' Itemised Report.csv',
       'itemised', supplier, month, count(i.month), count(DISTINCT product_imei), coalesce(sum(total), 0)
FROM pairs LEFT JOIN itemised_charges i USING (supplier, month) GROUP BY supplier, month
UNION ALL
SELECT 'summaries/' || supplier || strftime(month, '/%Y-%m (%b) - ') || supplier || ' - Summary Report.csv',
       'summary', supplier, month, count(c.month), NULL, coalesce(sum(total), 0)
FROM pairs LEFT JOIN cost_summary c USING (supplier, month) GROUP BY supplier, month
