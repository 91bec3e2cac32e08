-- uses: itemised_charges
WITH unattributed AS (
    SELECT supplier, sim_key, currency, month, coalesce(sum(total), 0) AS total,
           year(month) * 12 + month(month) - row_number() OVER (PARTITION BY supplier, sim_key ORDER BY month) AS spell
    FROM itemised_charges
    WHERE sim_key IS NOT NULL
    GROUP BY supplier, sim_key, currency, month
    HAVING count(product_imei) = 0
)
SELECT supplier, sim_key, min(month) AS first_month, max(month) AS last_month, count(*) AS months,
       currency, sum(total) AS cost, max(month) = latest AS ongoing
FROM unattributed
JOIN (SELECT supplier, max(month) AS latest FROM itemised_charges GROUP BY ALL) USING (supplier)
GROUP BY supplier, sim_key, currency, spell, latest
HAVING count(*) >= 3
