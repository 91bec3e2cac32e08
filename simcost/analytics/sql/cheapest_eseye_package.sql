-- uses: eseye_sim_charges
WITH prices AS (
    SELECT invoice_month AS month, trim(package_id, '''') AS package, item_ref, rate
    FROM eseye_lines
    WHERE rate IS NOT NULL AND package_id IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY month, package, item_ref ORDER BY count(*) DESC, rate) = 1
), quotes AS (
    SELECT c.month, c.iccid, c.tariff, s.package,
           round(s.rate + coalesce(data_quantity, 0) * d.rate + coalesce(sms_quantity, 0) * m.rate, 6) AS cost
    FROM eseye_sim_charges c
    JOIN prices s ON s.month = c.month AND s.item_ref = 'Service'
    JOIN prices d ON d.month = c.month AND d.package = s.package AND d.item_ref = 'Data'
    JOIN prices m ON m.month = c.month AND m.package = s.package AND m.item_ref = 'SMS'
)
SELECT month, iccid, own.tariff, own.cost AS current_cost, q.package AS best_tariff, q.cost AS best_cost,
       own.cost - q.cost AS saving
FROM quotes own JOIN quotes q USING (month, iccid)
WHERE own.package = own.tariff
QUALIFY row_number() OVER (PARTITION BY month, iccid ORDER BY q.cost, q.package <> q.tariff, q.package) = 1
