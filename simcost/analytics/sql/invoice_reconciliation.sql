-- uses: billed_lines, dropped_charges, itemised_charges, cost_summary
WITH amounts AS (
    SELECT supplier, month, billed FROM billed_lines
    UNION ALL BY NAME
    SELECT supplier, month, amount AS dropped FROM dropped_charges
    UNION ALL BY NAME
    SELECT supplier, month, total AS itemised, if(product_imei IS NULL, total, 0) AS unattributed,
           if(tariff IS NULL, total, 0) AS without_tariff
    FROM itemised_charges
    UNION ALL BY NAME
    SELECT supplier, month, total AS summarised FROM cost_summary
)
SELECT supplier, month, billed, dropped, itemised - (billed - dropped) AS multiplied,
       itemised, unattributed, without_tariff, summarised
FROM (SELECT supplier, month, coalesce(sum(COLUMNS(* EXCLUDE (supplier, month))), 0) AS "\0" FROM amounts GROUP BY ALL)
WHERE month BETWEEN DATE '2014-01-01' AND DATE '2015-12-01'
