-- uses: billed_lines, delivered_amounts
SELECT supplier, month,
       CASE WHEN supplier = 'Vodafone' AND month = DATE '2016-01-01' THEN 'deleted'
            WHEN d.n IS NULL THEN 'kept' WHEN s.n IS NULL THEN 'inserted' ELSE 'replaced' END AS action,
       coalesce(s.n, 0) AS lines_before, if(action = 'deleted', 0, coalesce(d.n, s.n)) AS lines_after,
       coalesce(s.billed, 0) AS billed_before,
       if(action = 'deleted', 0, coalesce(d.billed, s.billed)) AS billed_after
FROM (SELECT supplier, month, count(*) AS n, coalesce(sum(billed), 0) AS billed FROM billed_lines GROUP BY ALL) s
FULL JOIN (SELECT supplier, month, count(*) AS n, coalesce(sum(billed), 0) AS billed FROM delivered_amounts GROUP BY ALL) d
    USING (supplier, month)
