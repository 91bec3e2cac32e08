-- uses: aeris_sim_charges, eseye_sim_charges, vodafone_sim_charges
WITH billed AS (
    SELECT 'Aeris' AS supplier, imsi AS sim_key, month, tariff, total FROM aeris_sim_charges WHERE tariff IS NOT NULL
    UNION ALL
    SELECT 'Eseye', iccid, month, tariff, total FROM eseye_sim_charges WHERE tariff IS NOT NULL
    UNION ALL
    SELECT 'Vodafone', imsi, month, tariff, total FROM vodafone_sim_charges WHERE tariff IS NOT NULL
)
SELECT b.*, p.month AS previous_month, p.tariff AS previous_tariff, p.total AS previous_total,
       EXISTS (
           SELECT 1 FROM billed e
           WHERE e.supplier = b.supplier AND e.sim_key = b.sim_key AND e.tariff = b.tariff AND e.month < b.month
       ) AS is_return
FROM billed b ASOF JOIN billed p ON p.supplier = b.supplier AND p.sim_key = b.sim_key AND b.month > p.month
WHERE b.tariff <> p.tariff
