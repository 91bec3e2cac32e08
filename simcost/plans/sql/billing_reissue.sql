-- uses: cost_summary_as_delivered, cost_summary, load_wl_invoice_files, load_aeris_invoice_files
-- uses: load_eseye_invoice_files, load_vodafone_invoice_files
WITH delivered AS (
    SELECT supplier, invoice_month AS month, 2 AS run FROM load_wl_invoice_files
    UNION SELECT 'Aeris', invoice_month, 2 FROM load_aeris_invoice_files
    UNION SELECT 'Eseye', invoice_month, 2 FROM load_eseye_invoice_files
    UNION SELECT 'Vodafone', invoice_month, 2 FROM load_vodafone_invoice_files
), published AS (
    SELECT supplier, month, entity, total AS earlier, 0 AS later FROM cost_summary
    UNION ALL SELECT supplier, month, entity, 0, total FROM cost_summary_as_delivered
)
SELECT supplier, month, entity, if(supplier IN ('Intelligent', 'Eseye'), 'USD', 'GBP') AS currency,
       sum(earlier) AS total_before, sum(later) AS total_after, sum(later - earlier) AS adjustment,
       coalesce(run, 1) AS published_by
FROM published LEFT JOIN delivered USING (supplier, month)
GROUP BY ALL
