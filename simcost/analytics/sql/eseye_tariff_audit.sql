-- uses: eseye_sim_list, eseye_sim_charges
WITH listed AS (
    SELECT * FROM eseye_sim_list
    WHERE iccid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY iccid ORDER BY response_id DESC, position DESC) = 1
), billed AS (
    SELECT * FROM eseye_sim_charges WHERE month = (SELECT max(month) FROM eseye_sim_charges)
)
SELECT iccid, l.package_id AS listed_tariff, b.tariff AS billed_tariff, b.total,
       CASE WHEN l.iccid IS NULL THEN 'not_listed' WHEN b.iccid IS NULL THEN 'not_billed'
            WHEN l.package_id IS NULL OR b.tariff IS NULL THEN 'unknown'
            WHEN l.package_id = b.tariff THEN 'match' ELSE 'mismatch' END AS verdict
FROM listed l FULL JOIN billed b USING (iccid)
