-- uses: billed_lines, itemised_charges, cost_summary
-- swaps: wl_lines for wl_lines_with_landed
SELECT supplier, month, if(supplier IN ('Intelligent', 'Eseye'), 'USD', 'GBP') AS currency,
       coalesce(i.n, 0) AS itemised_rows, coalesce(i.total, 0) AS itemised_total,
       coalesce(s.n, 0) AS summary_rows, coalesce(s.total, 0) AS summary_total
FROM (SELECT DISTINCT supplier, month FROM billed_lines)
LEFT JOIN (SELECT supplier, month, count(*) AS n, sum(total) AS total FROM itemised_charges GROUP BY ALL) i
    USING (supplier, month)
LEFT JOIN (SELECT supplier, month, count(*) AS n, sum(total) AS total FROM cost_summary GROUP BY ALL) s
    USING (supplier, month)
WHERE month BETWEEN DATE '2014-01-01' AND DATE '2015-12-01'
